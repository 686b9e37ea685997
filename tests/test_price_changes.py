"""Price-change events against a brute-force walk, with tiny seq buckets and split batches."""

from hypothesis import given, settings
from hypothesis import strategies as st

from dialtone.operators.sequences import price_runs, price_steps

PRICES = st.sampled_from(["$1", "$2", None, ""])
OBS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), PRICES), min_size=1, max_size=30)


def brute_force(rows):
    out, last = set(), {}
    for seq, (phone, price) in enumerate(rows):
        if phone not in last or last[phone] != price:
            out.add((seq, phone, price, last.get(phone)))
        last[phone] = price
    return out


@settings(max_examples=15, deadline=None)
@given(OBS, st.integers(min_value=1, max_value=4))
def test_changes_equal_brute_force(spark, rows, bucket):
    data = [(i, p, pr, None) for i, (p, pr) in enumerate(rows)]
    obs = spark.createDataFrame(data, "seq long, phone string, price string, crawled_at timestamp")
    assert {tuple(r)[:4] for r in price_steps(obs, bucket).where("changed").collect()} == brute_force(rows)


def brute_force_runs(rows):
    runs, current = [], {}
    for seq, (phone, price) in enumerate(rows):
        r = current.get(phone)
        if r is None or r["price"] != price:
            r = {"phone": phone, "price": price, "first": seq, "last": seq, "n": 0}
            runs.append(r)
            current[phone] = r
        r["last"] = seq
        r["n"] += 1
    return {(r["phone"], r["price"], r["first"], r["last"], r["n"]) for r in runs}


@settings(max_examples=20, deadline=None)
@given(OBS, st.integers(min_value=1, max_value=4))
def test_price_runs_equal_brute_force(spark, rows, bucket):
    df = spark.createDataFrame([(i, p, pr, None) for i, (p, pr) in enumerate(rows)],
                               "seq long, phone string, price string, crawled_at timestamp")
    got = {(r.phone, r.price, r.first_seq, r.last_seq, r.observations) for r in price_runs(df, bucket).collect()}
    assert got == brute_force_runs(rows)
