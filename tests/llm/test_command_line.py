from docketflow.llm.__main__ import main
from tests.llm.corpora import read_sample_texts


def test_writes_query_result_to_output_dir(spark, samples, out_dir):
    main(["line_quality", "--input", str(samples / "sf0.001"), "--output", out_dir])
    assert spark.read.parquet(out_dir).count() == len(
        read_sample_texts(samples / "sf0.001")
    )
