import os

from tests.llm.corpus import change, frame, text
from tillpoint.session import new_work_dir


def test_stages_on_planted_documents(spark):
    """Made-up insults, lines, copies and a benchmark passage go; clean documents stay."""
    import corpus_pipeline

    boiler, bench, base = text(10, 9000), text(20, 9001), text(600, 9002).replace("\n", " ")
    texts = {i: text(60, i) for i in range(100)}
    texts |= {i: text(20, i) + " grobash " + text(20, i + 700) for i in range(200, 230)}
    texts |= {300: base, 301: change(base, 1, 1), 302: f"{text(30, 302)}\n{bench}", 303: boiler, 304: f"{boiler}\n{text(40, 304)}", 305: None, 306: ""}
    path = new_work_dir(spark, "tables")
    frame(spark, texts).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 200)) for i in range(220)], "doc_id bigint, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, bench)], "item_id bigint, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, path).collect(), docs.schema)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["toxicity"]) == set(texts) - set(range(200, 230))
    assert left["line dedup"][304] == text(40, 304) and len(left["line dedup"]) == len(left["toxicity"])
    assert set(left["line dedup"]) - set(left["near dedup"]) == {301, 306}
    assert set(left["near dedup"]) - set(left["decontamination"]) == {302}
    assert corpus_pipeline.run(spark, path).count() > 50
