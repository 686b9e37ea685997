"""Preparation of text for training language models.

Each module holds one operator over a table of documents (`doc_id`, `text`,
`lang`, `source`, ...) or fetched pages (`page_id`, `url`, `html`):

    sentence_pieces   encode texts with a piece vocabulary, and decode them
    bilinear_lm       score texts with a log-bilinear language model
    imatch            fingerprints from terms of middling rarity
    token_records     token ids in checksummed binary record files
    host_reputation   allow or block URLs by rules and by what their hosts served
    rule_ensemble     quality classifier made of weighted rules
    main_text         the article inside an HTML page
    robust_outliers   quality rules and robust multivariate outliers
    mixture           mix sources to target weights
    sketch_dedup      near-duplicate documents
    periodic_runs     stretches of words that repeat over and over
    token_alignment   which tokens of two tokenizers stand for the same text
    byte_pairs        encode texts with a byte-pair vocabulary, and decode them

`jobs` has the jobs that read tables from a folder.
"""
