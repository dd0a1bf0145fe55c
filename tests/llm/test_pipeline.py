from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, small_dir, odd, empty):
    for docs in (odd, empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small_dir)
            assert kept.columns == docs.columns, name
            assert kept.count() <= docs.count()
    ids = [r.doc_id for r in corpus_pipeline.STAGES[1][1](spark, odd, small_dir).select("doc_id").collect()]
    assert len([i for i in ids if i in (0, 1, 2, 3)]) == 1 and {5, 6, 7, None} <= set(ids) and ids.count(4) == 1
