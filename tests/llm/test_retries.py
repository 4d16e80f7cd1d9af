"""Test that tasks that write files directly are idempotent under Spark task retries."""

from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context

from pyspark import TaskContext

from mastwatch.llm import plans, token_files, warc
from mastwatch.llm.storage import create_file
from mastwatch.session import build_session
from tests.llm.corpus import generate_prose, write_table
from tests.support import to_tuples


def read_outputs(spark, data_dir):
    return [
        sorted(to_tuples(plan(spark, data_dir)))
        for plan in (plans.token_file_index, plans.archived_pages)
    ]


def read_back_after_lost_attempts(data_dir):
    """Return the outputs after injected task failures. Needs its own process, as a local session's retry limit is fixed at startup."""

    @contextmanager
    def create_file_with_failures(path):
        attempt = TaskContext.get().attemptNumber()
        with create_file(path) as sink:
            yield sink
            if attempt == 0:
                raise OSError("Lost before the file was complete")
        if attempt == 1:
            raise OSError("Lost after the file had appeared")

    token_files.create_file = warc.create_file = create_file_with_failures
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{data_dir}/shared",
    }
    with build_session("local[2,3]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return read_outputs(spark, data_dir)


def test_token_file_and_archive_writes_recover_from_two_task_failures(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [(doc_id, generate_prose(doc_id, 40)) for doc_id in range(30)],
    )
    pages = [
        (page_id, f"https://example.org/{page_id}", generate_prose(page_id % 4, 300))
        for page_id in range(10)
    ]
    data_dir = write_table(
        tmp_path, "pages", pages, "page_id bigint, url string, html string"
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(read_back_after_lost_attempts, data_dir)
        assert read_outputs(spark, data_dir) == retry_future.result()
    assert len({path.parent for path in tmp_path.glob("shared/*/_attempt-*")}) == 2
