from sheafcast.llm.__main__ import main
from sheafcast.llm.queries import page_main_texts
from tests.sessions import sorted_rows


def test_cli_writes_job_output(spark, small_sample, tmp_path):
    main(["page_main_texts", small_sample, f"{tmp_path}/texts"])
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/texts")) == sorted_rows(
        page_main_texts(spark, small_sample)
    )
