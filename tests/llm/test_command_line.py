import pyarrow.parquet as pq
import pytest

from chatlens.llm.__main__ import main
from tests.support import data_folder, to_sorted_rows


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("web_archive_round_trip", "pages", "page_id"),
    ],
)
def test_job_writes_all_rows_and_rejects_existing_output_dir(
    spark, tmp_path, job, table, key
):
    data_dir = data_folder("sf0.001")
    output_dir = tmp_path / "out"
    main([job, data_dir, str(output_dir)])
    actual, expected = (
        pq.read_table(path, columns=[key])
        for path in (output_dir / "result", f"{data_dir}/{table}.parquet")
    )
    assert to_sorted_rows(actual) == to_sorted_rows(expected)
    assert any(output_dir.glob("files/*.warc.zst")) == (table == "pages")
    with pytest.raises(SystemExit):
        main([job, data_dir, str(output_dir)])
