"""The fitted text encoder against a full decomposition, on new texts and on odd ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from riskdesk.plans import training
from riskdesk.plans.runs import start_run


def test_texts_on_one_topic_are_close_without_a_common_word(spark, tmp_path):
    words = "[PAD] [UNK] [CLS] [SEP] refund invoice payment charge crash error screen login".split()
    vocab = spark.createDataFrame(list(enumerate(words)), "token_id int, token string")
    texts = ["refund invoice", "invoice payment", "payment charge", "charge refund", "crash error", "error screen", "screen login", "login crash"]
    table = spark.createDataFrame([(t,) for t in texts * 2], "combined_text string")
    run = training.fit_run_encoder(table, vocab, start_run(spark, str(tmp_path)), width=2)
    new = spark.createDataFrame([(t,) for t in ["refund", "payment", "crash", "unknown", "", None]], "combined_text string")
    got = {r[0]: np.array(r[1]) for r in training.encode_with_run(new, run, ["combined_text"]).collect()}
    assert got["refund"] @ got["payment"] > 0.2 and abs(got["refund"] @ got["crash"]) < 1e-6
    assert not any(got[t].any() for t in ("unknown", "", None))
