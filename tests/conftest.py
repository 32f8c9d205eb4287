from __future__ import annotations

import os

import pytest

from talentlake.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = build_session(
        "local[4]",
        "talentlake-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def write_landing(spark, root: str, files, lines, log=()) -> str:
    """Write made-up landing tables under ``root`` and return it.

    ``files`` rows: (file_id, file_name, load_ts as text), and the arrival time
    if it differs from the load time; ``lines``: {file_id: [line, ...]}
    numbered from 1.
    """
    spark.createDataFrame(
        [(f, n, arrived[0] if arrived else ts, ts, "tester") for f, n, ts, *arrived in files],
        "file_id BIGINT, file_name STRING, uploaded_at STRING, load_ts STRING, uploader STRING",
    ).selectExpr(
        "file_id", "file_name", "CAST(uploaded_at AS TIMESTAMP) AS uploaded_at",
        "CAST(load_ts AS TIMESTAMP) AS load_ts", "uploader",
    ).write.parquet(f"{root}/upload_files.parquet")
    rows = [(f, i + 1, text) for f, texts in lines.items() for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "file_id BIGINT, line_no INT, line STRING").write.parquet(f"{root}/upload_lines.parquet")
    spark.createDataFrame(list(log), "file_id BIGINT, stage STRING, committed_at STRING").selectExpr(
        "file_id", "stage", "CAST(committed_at AS TIMESTAMP) AS committed_at"
    ).write.parquet(f"{root}/load_log.parquet")
    return root


@pytest.fixture
def landing(spark, tmp_path):
    """Write made-up landing tables under a fresh folder and return its path; see ``write_landing``."""
    return lambda files, lines, log=(): write_landing(spark, str(tmp_path / "landing"), files, lines, log)
