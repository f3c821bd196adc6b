"""The whole corpus pipeline on a small made-up folder of tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import tiktoken

import corpus_pipeline
from matchform.llm import byte_pairs


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path, monkeypatch):
    pick = random.Random(12)
    text = lambda: " ".join("".join(pick.choice(["ka", "lo", "mi", "tu"]) for _ in range(pick.randint(1, 3))) for _ in range(pick.randint(50, 90)))
    good = {i: text() for i in range(240)}
    copies = {300 + i: good[i].replace(" ", "\n") for i in range(20)}  # equal but for white space
    near = {400 + i: good[30 + i].capitalize() for i in range(20)}  # equal but for letter case
    junk = {500 + i: "".join(pick.choice("#$%XYZQ!? ") for _ in range(300)) for i in range(15)}  # made-up noise
    texts = good | copies | near | junk | {600: None, 601: ""}
    rows = [(i, t, "en" if i % 3 else None, pick.choice(["a", "a", "b", None])) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 500)) for i in texts], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, store = {}, corpus_pipeline.staged

    def recorded(df, name):
        stored = store(df, name)
        kept[name.removeprefix("pipeline-")] = Counter(r.doc_id for r in stored.select("doc_id").collect())
        return stored

    monkeypatch.setattr(corpus_pipeline, "staged", recorded)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert list(kept) == [name for name, _ in corpus_pipeline.STAGES]

    clean = set(kept["quality"])
    assert not clean & set(junk) and len(clean & set(good)) >= 235
    distinct = set(kept["exact_duplicates"])
    assert clean - distinct == {300 + i for i in range(20) if {i, 300 + i} <= clean}
    different = set(kept["near_duplicates"])
    assert {400 + i for i in range(20) if {30 + i, 400 + i} <= distinct} <= distinct - different
    assert len(different & set(good)) >= 230
    assert set(kept["source_mix"]) <= different and max(kept["source_mix"].values()) <= 3
    assert kept["tokens"] == kept["source_mix"]
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})
    for r in result:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.n_tokens and plain.decode(ids) == texts[r.doc_id]
