import corpus_pipeline
from adsight.llm.frames import documents


def test_each_stage_keeps_the_columns_and_acts_on_its_predecessor(spark, odd):
    docs = documents(spark, odd)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, odd), f"test-{name}")
        assert out.columns == docs.columns
        assert out.exceptAll(docs).count() == 0 or name == "secret_scan"
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0
    encoded = corpus_pipeline.encode(spark, docs, odd)
    assert encoded.count() == sizes[4]
    assert encoded.filter("n_tokens = 0").isEmpty()


def test_odd_tables_pass_through_every_stage(spark, odd):
    # Texts made up for this test, with a credential that nobody uses.
    usual = " ".join(f"word{i}" for i in range(60))
    rows = [(None, usual, None, None, 1), (None, usual, None, None, 1), (3, None, "en", "a", 2), (4, "", "en", "a", 3),
            (5, f"{usual} and more password = 'Xy7Zq81mm' here", "en", "a", 4), (5, f"{usual} other end", "en", "a", 5)]
    schema = "doc_id long, text string, lang string, source string, text_mark int"
    docs = spark.createDataFrame(rows, schema)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, odd)
            if name == "quality_rules":
                assert {r.text for r in out.collect()} <= {r[1] for r in rows if r[1]}
            elif name == "near_dedup":
                assert out.count() == (3 if table is docs else 0)
            else:
                assert out.count() == table.count()
            if name != "bpe":
                assert out.columns == docs.columns
            if name == "secret_scan" and table is docs:
                texts = [r.text for r in out.collect()]
                assert sum("[SECRET]" in (t or "") for t in texts) == 1 and not any("Xy7Zq81mm" in (t or "") for t in texts)
