"""Alignment of vocabularies, packing and clustering against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm import alignment, centroids, packing

from .texts import SCHEMA, documents

# Made-up texts with marks of special tokens, odd spaces, and letters that vocabularies spell in bytes.
ODD_TEXTS = ["a  b", " a", "a ", "ａｂ ①", "x\n y", "\t", "a b", "é", "▁x", "a\r\nb", "\x00a", "don't e.g., 12 3.4", "<|endoftext|> <s> x   y", "   ",
             "x\n\n", "One.\nTwo\n", "　 a", "日本 語", "ÉCOLE Œuvre İx", "a  b", "tail<|startoftext|>"]
ROWS = documents() + [(1000 + i, t, "en", "a", 0) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", "a", 0), (3, "same id", "en", "a", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(text: str | None, a, b) -> tuple:
    """Token ids, byte ends and byte-sharing pairs, straight from both libraries."""
    nothing = [], [], 0, [], ""
    if not text:
        return nothing
    letters = {c: n for n, c in alignment.byte_letters().items()}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return nothing
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes))
    shared = sum(max(x - len(s), y - len(t)) < min(x, y) for x, s in zip(a_ends, a_bytes) for y, t in zip(b_ends, b_bytes)) if len(text) < 2000 else None
    links, groups, i, j = [], [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
        links.append((a_ids[x - 1], b_ids[y - 1]))
        groups.append(",".join(map(str, a_ids[i:x])) + "|" + ",".join(map(str, b_ids[j:y])))
        i, j = x, y
    return a_ids, b_ids, shared, links, ";".join(groups)


def test_alignment_matches_both_libraries(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    want = {(r[0], r[1]): plain_alignment(r[1], a, b) for r in ROWS}
    counts = Counter(link for r in ROWS for link in want[r[0], r[1]][3])
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    aligned = alignment.align_tokenizers(docs, ["doc_id", "text"])
    found = aligned.withColumn("support", alignment.link_support(aligned)).collect()
    assert len(found) == len(ROWS)
    for row in found:
        a_ids, b_ids, shared, links, groups = want[row.kept.doc_id, row.kept.text]
        assert (row.n_a, row.n_b, list(zip(row.link_a, row.link_b)), row.groups) == (len(a_ids), len(b_ids), links, groups), row.kept.text
        assert shared is None or row.n_shared == shared
        assert row.support == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_link_support_takes_few_texts_at_a_time(spark):
    links = [[(1, 5), (2, 6), (1, 5)], [(1, 6)], [], None]
    texts = spark.createDataFrame([(None if x is None else np.array(x, ">i4").tobytes(),) for x in links], "links binary")
    supported = texts.select("links", alignment.link_support(texts).alias("support"))
    assert [tuple(r.support) for r in supported.collect()] == [(3, 5), (1, 1), (0, 0), (0, 0)]
    # An Arrow batch would hold the links of up to 10,000 texts.
    assert "ArrowEvalPython" not in supported._jdf.queryExecution().executedPlan().toString()


def test_packed_ids_are_those_of_whole_texts(docs, spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for row in docs.select("text", packing.document_ids(spark, "text", end_id=1).alias("ids")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == [*whole.encode(row.text or "", add_special_tokens=False).ids, 1], row.text


def test_packing_fills_sequences_without_gaps(docs, spark):
    capacity = 64
    cut = docs.withColumn("ids", packing.document_ids(spark, "text")).select("doc_id", "text", "size", F.inline(packing.cut_pieces("ids", capacity)))
    cut = cut.withColumn("length", (F.octet_length("ids") / 4).cast("int"))
    packed = packing.pack_pieces(cut, ["doc_id", "piece"], capacity=capacity)
    rows = packed.collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.place.sequence_id].append((r.place.offset, r.length, r.ids))
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / capacity + 1  # no packing needs fewer than the sum of lengths fills
    assert Counter((r.doc_id, r.text) for r in rows if r.piece == 0) == Counter((r[0], r[1]) for r in ROWS)
    joined = {r.sequence_id: r.ids for r in packing.joined_sequences(packed).collect()}
    assert joined == {s: b"".join(bytes(p[2]) for p in sorted(parts)) for s, parts in sequences.items()}


def test_pieces_without_a_usable_length_have_no_place(spark):
    rows = spark.createDataFrame([(1, 3), (1, 3), (2, 0), (3, None), (4, 11), (5, 10)], "id long, length int")
    places = {(r.id, r.length): r.place for r in packing.pack_pieces(rows, ["id"], capacity=10).collect()}
    assert {k for k, v in places.items() if v is None} == {(2, 0), (3, None), (4, 11)}
    assert packing.pack_pieces(rows.limit(0), ["id"]).count() == 0


def test_plan_is_best_fit_over_single_pieces():
    pick = random.Random(5)
    for _ in range(20):
        capacity = pick.choice([10, 37, 100])
        counts = Counter(pick.randint(1, capacity) for _ in range(400))
        left = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = [r for r in left if r >= length]
            if fitting:
                left.remove(min(fitting))
            left.append((min(fitting) if fitting else capacity) - length)
        plan = packing.plan_sequences(counts, capacity)
        used = Counter()
        for i, row in enumerate(plan.itertuples()):
            after = plan["first"][i + 1] if i + 1 < len(plan) else sum(counts.values())
            for k in range(after - row.first):
                used[row.sequence + k // row.each] += row.length
        assert sorted(capacity - u for u in used.values()) == sorted(left)


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int) -> tuple[dict, list]:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centres = [vectors[i] for i in first]
    for step in range(rounds + 1):
        near = {i: min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres)) for i, v in vectors.items()}
        if step == rounds:
            return near, centres
        for k in range(len(centres)):
            own = [vectors[i] for i, (_, best) in near.items() if best == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own)]


@pytest.mark.parametrize("clusters, rounds, spread", [(8, 10, 3), (30, 3, 40), (5, 0, 1)])
def test_clusters_match_a_plain_version(spark, clusters, rounds, spread):
    pick = random.Random(clusters)
    rows = [(i, [pick.randint(-spread, spread) / 4 for _ in range(5)]) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(60)]  # one very common vector
    odd = [(900, None), (901, [1.0] * 4), (902, [float("nan")] * 5), (903, [None] * 5), (904, [float("inf")] * 5), (905, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    near, centres = plain_clusters({i: [int(np.floor(4 * x)) for x in v] for i, v in rows}, clusters, rounds)
    assigned, found = centroids.cluster_vectors(df, centroids.whole_components("embedding", 4.0, 5), clusters, rounds)
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == near
    sums = {k: [d for d, best in near.values() if best == k] for k in range(len(centres))}
    assert {r.cluster: (r.centroid, r.size, r.inertia) for r in found.collect()} == {k: (c, len(sums[k]), sum(sums[k])) for k, c in enumerate(centres)}


def test_clusters_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    assigned, found = centroids.cluster_vectors(df, centroids.whole_components("embedding", 1.0, 1))
    assert sorted(r.distance for r in assigned.collect()) == [0, 0, 0] and found.count() == 2
    assigned, found = centroids.cluster_vectors(df.limit(0), centroids.whole_components("embedding", 1.0, 1))
    assert assigned.count() == found.count() == 0
    with pytest.raises(ValueError):
        centroids.cluster_vectors(df, centroids.whole_components("embedding", float(1 << 25), 1))
