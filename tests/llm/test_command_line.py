from tests.llm.support import documents
from tests.support import collect_sorted_tuples
from weirlake.llm.__main__ import main


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, ["on 2024-02-29", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["pseudonyms", str(tmp_path), f"{tmp_path}/result"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "kinds"
    ) == [(0, ["date"]), (1, [])]
