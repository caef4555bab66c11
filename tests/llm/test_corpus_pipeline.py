"""The pipeline from raw documents to shards, on made-up tables with one planted case for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def test_each_stage_takes_out_what_it_should_and_leaves_the_rest(spark, tmp_path):
    rng = random.Random(11)
    clean = {i: words(rng, 60) for i in range(300)}
    # Made-up insults, copies with one changed word, and a passage with a question and its answer.
    toxic = {1000 + i: words(rng, 30) + " grumble" + rng.choice(["s", "d", "r"]) for i in range(100)}
    copies = {2000 + i: clean[i] + " more" for i in range(20)}
    item = words(rng, 25).capitalize() + ". " + words(rng, 8).capitalize() + "."
    leaked = {3000 + i: f"{words(rng, 80)} {item} {words(rng, 80)}" for i in range(5)}
    texts = clean | toxic | copies | leaked | {4000: None, 4001: ""}
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i >= 1000)) for i in [*range(150), *range(1000, 1060)]], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    shards = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r for r in shards.collect()}
    assert shards.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(kept) == shards.count()
    assert all(r.text == texts[i] for i, r in kept.items())
    assert not kept.keys() & (toxic.keys() | leaked.keys())
    assert not [i for i in range(20) if i in kept and 2000 + i in kept]
    # The mix leaves out a twentieth of the words.
    assert 0.9 * len(clean) <= len(kept.keys() & (clean.keys() | copies.keys())) <= len(clean)
    sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
    assert len(sizes) == corpus_pipeline.SHARDS and max(sizes) - min(sizes) <= 1
    assert shards.groupBy("shard").agg((F.max("slot") + 1 - F.count("slot")).alias("gap")).where("gap <> 0").count() == 0
