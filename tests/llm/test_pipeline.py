import corpus_pipeline
from outcomelab.session import materialize


def test_stages_keep_the_columns(spark, docs, no_docs):
    for given in (docs, no_docs):
        left = given
        for _, stage in corpus_pipeline.STAGES:
            left = materialize(stage(spark, left, ""))
            if stage is not corpus_pipeline.packing:
                assert left.columns == given.columns
        assert bool(left.count()) == (given is docs)
