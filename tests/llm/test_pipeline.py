"""The whole pipeline on a small corpus made up for these tests, and keys that hold many rows."""

import collections
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm.components import components


def test_sequences_can_be_rebuilt_from_the_result(spark, tmp_path):
    rng = random.Random(5)
    words = {k: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(80)] for k, letters in
             {"aa": "abcdefgh", "bb": "ijklmnop"}.items()}
    # The source "rare" is short of its share of the mix, so its documents repeat.
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(rng.choice([40, 60, 3000]))), k, "rare" if i % 20 == 0 else "web")
            for i, k in enumerate(["aa", "bb"] * 150)]
    rows += [(1000 + i, rows[7][1], "bb", "web") for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = {i: t for i, t, _, _ in rows}
    sequences = collections.defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        # A piece reads as a part of its document: the mix cuts only after whole words.
        assert coder.decode(ids[: len(ids) - (ids[-1] == 0)].tolist()) in text[r.doc_id]
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 2048
    seen = collections.Counter(r.doc_id for r in got if r.piece == 0)
    assert max(seen.values()) > 1 and len([i for i in seen if text[i] == rows[7][1]]) <= 1


def test_components_of_a_node_with_most_links(spark):
    hub = spark.range(3000).select(F.lit(5000).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(6000, 6040).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {r.node: r.root for r in components(hub.union(chain)).collect()}
    assert got == {**{i: 0 for i in [*range(3000), 5000]}, **{i: 6000 for i in range(6000, 6041)}}
    assert components(hub.limit(0)).count() == 0
