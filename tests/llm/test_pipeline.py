"""The whole pipeline on a small corpus; its toxic words and personal data are made up for the test."""

import random

import corpus_pipeline


def test_stages_filter_rewrite_and_pack(spark, tmp_path):
    rng = random.Random(3)
    words = ["ka", "lomi", "neru", "sotiva", "mine", "ruso", "tiva", "kalo", "mikane", "lo"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    docs = [(i, text(80) + (" gnarf" + rng.choice(words) if i % 4 == 0 else "")) for i in range(240)]
    labels = [(i, int(i % 4 == 0)) for i in range(240)]
    near = text(100)
    docs += [(500, "Twice"), (501, "twice"), (600, near), (601, near + " more"), (602, near + " a.b@x.org"), (700, None), (None, "no id")]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, columns = [], docs.columns
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{step}")
        docs = spark.read.parquet(f"{tmp_path}/{step}")
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.columns == columns or name == "packing"
    toxic = {i for i, label in labels if label}
    everything = {r[0] for r in rows}
    assert kept[0] == everything - toxic
    assert kept[1] == kept[0] - {500}
    assert kept[2] == kept[3] == kept[4] == kept[1] - {601, 602}


def test_a_repeated_id_loses_only_its_near_copy(spark):
    near, other = (" ".join(f"{word}{i}" for i in range(100)) for word in ("ka", "lo"))
    rows = [(2, near + " more"), (1, near), (2, other), (3, near + " again"), (None, near + " without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[1], rows[2], rows[4]}


def test_other_columns_stay_as_they_are(spark):
    """Whatever their names, which the stages may use for columns of their own."""
    names = ["row_key", "key", "row", "id", "_id", "digest", "kept", "n_entities", "_mentions", "component_id"]
    rows = [(1, "call a.b@x.org now", 18), (1, "call a.b@x.org now", 18), (2, "other words", 11), (3, None, 0)]
    docs = spark.createDataFrame([(*r, *(f"{r[0]} {name}" for name in names)) for r in rows],
                                 "doc_id long, text string, n_chars int, " + ", ".join(f"{name} string" for name in names))
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.replace_personal_data):
        docs = stage(spark, docs, "")
    found = docs.orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [1, 2, 3] and all(r[name] == f"{r.doc_id} {name}" for r in found for name in names)
