"""Check that streaming output is independent of arrival order, micro-batch size and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from mailsieve.operators.encryption import to_hex
from mailsieve.queries import streams
from mailsieve.runtime import background_steps
from mailsieve.sources.tables import table_path
from mailsieve.streaming import ingest, tallies, verdicts
from mailsieve.streaming.feeds import TriggerConfig
from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_table_rows, write_files

ONE_FILE_AT_A_TIME = TriggerConfig(max_batch_bytes=1)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last micro-batch was written."""
    last_commit = max(
        (output_dir / "checkpoint/commits").glob("[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    last_commit.unlink()


def run_incrementally_with_crash(data_dir, table_name, tmp_path, job):
    """Split a table into three files, run the job on two, simulate a crash, then rerun with a backdated third file."""
    table = pq.read_table(table_path(data_dir, table_name))
    source_dir = tmp_path / "feed.parquet"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            table.take(list(range(file_index, table.num_rows, 3))),
            source_dir / f"{file_index}.parquet",
        )
        if file_index == 1:
            job(str(source_dir), str(output_dir))
            delete_last_commit(output_dir)
    os.utime(source_dir / "2.parquet", (10**9, 10**9))
    return job(str(source_dir), str(output_dir))


def expected_network_predictions(data_dir):
    inbox = read_table_rows(data_dir, "inbox_mails")
    client_by_message = {row["message_id"]: row["client_id"] for row in inbox}
    predictions = brute_force.classify_messages(
        read_table_rows(data_dir, "net_weights"), "gru", inbox
    )
    return [
        (message_id, client_by_message[message_id], score, predicted)
        for message_id, _, score, predicted in predictions
    ]


def outbox(data_dir):
    tables = (
        read_table_rows(data_dir, name)
        for name in ("sealed_weights", "key_pairs", "inbox_mails")
    )
    return [
        (message_id, key_id, f"{score:x}")
        for message_id, key_id, score in brute_force.compute_encrypted_scores(*tables)
    ]


def test_ingests_file_table(spark, odd_dir, tmp_path):
    job = partial(ingest.ingest_folders, spark, pace=ONE_FILE_AT_A_TIME)
    result_df = run_incrementally_with_crash(odd_dir, "mail_files", tmp_path, job)
    assert_same_rows(
        result_df, run_sql(odd_dir, streams.STREAM_INGEST_MAIL_FOLDERS_SQL)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select("file_path")
    assert_same_rows(
        quarantine_df, [("box0/ham/latin.txt",), ("box0/ham/surrogate.txt",)]
    )


def test_ingests_directory_tree(spark, odd_dir, tmp_path):
    files = read_table_rows(odd_dir, "mail_files")
    for file_batch in (files[::2], files[1::2]):
        write_files(
            tmp_path / "tree",
            {file["file_path"]: file["file_bytes"] for file in file_batch},
        )
        result_df = ingest.ingest_folders(spark, f"{tmp_path}/tree", f"{tmp_path}/out")
    assert_same_rows(
        result_df, run_sql(odd_dir, streams.STREAM_INGEST_MAIL_FOLDERS_SQL)
    )


def test_single_empty_file_is_ingested_while_polling_and_retained_after_source_is_moved(
    spark, tmp_path
):
    (tmp_path / "tree").mkdir()
    job = partial(ingest.ingest_folders, spark, f"{tmp_path}/tree", f"{tmp_path}/out")
    with background_steps(spark, 1) as submit:
        future = submit(job, TriggerConfig(poll_seconds=1))
        deadline = time.monotonic() + 90
        write_files(tmp_path / "tree", {"box/ham/empty.txt": b""})
        while (
            not (future.done() or (tmp_path / "out/mails/batch=-1").exists())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        met_deadline = time.monotonic() < deadline
        for query in spark.streams.active:
            query.stop()
    assert met_deadline
    (tmp_path / "tree/box/ham/empty.txt").rename(tmp_path / "archived.txt")
    assert_same_rows(job(), [("box/ham/empty.txt", "", 0)])


def test_linear_model_predictions(spark, odd_dir, tmp_path):
    def job(inbox_path, output_path):
        weights_path = table_path(odd_dir, "linear_weights")
        return verdicts.score_with_linear_model(
            spark, inbox_path, weights_path, output_path, ONE_FILE_AT_A_TIME
        )

    result_df = run_incrementally_with_crash(odd_dir, "inbox_mails", tmp_path, job)
    assert_same_rows(result_df, run_sql(odd_dir, streams.STREAM_SCORE_INBOX_SQL))


def test_network_predictions(spark, odd_dir, tiny_dir, tmp_path):
    def job(inbox_path, output_path):
        return verdicts.score_with_network(
            spark, inbox_path, table_path(odd_dir, "net_weights"), output_path
        )

    assert_same_rows(
        run_incrementally_with_crash(odd_dir, "inbox_mails", tmp_path, job),
        expected_network_predictions(odd_dir),
    )
    assert_same_rows(
        streams.stream_score_gru(spark, tiny_dir),
        expected_network_predictions(tiny_dir),
    )


def test_encrypted_outbox(spark, odd_dir, tiny_dir, tmp_path):
    def job(inbox_path, output_path):
        model_paths = table_path(odd_dir, "sealed_weights"), table_path(
            odd_dir, "key_pairs"
        )
        return verdicts.score_with_sealed_model(
            spark, inbox_path, *model_paths, output_path
        )

    result_df = run_incrementally_with_crash(odd_dir, "inbox_mails", tmp_path, job)
    assert_same_rows(
        result_df.select("message_id", "key_id", to_hex("ciphertext")), outbox(odd_dir)
    )
    assert "email" not in spark.read.parquet(f"{tmp_path}/out/outbox").columns
    assert_same_rows(streams.stream_score_encrypted(spark, tiny_dir), outbox(tiny_dir))


def test_daily_spam(spark, odd_dir, tmp_path):
    def job(inbox_path, output_path):
        return tallies.track_daily_spam(
            spark,
            inbox_path,
            table_path(odd_dir, "linear_weights"),
            output_path,
            ONE_FILE_AT_A_TIME,
        )

    result_df = run_incrementally_with_crash(odd_dir, "inbox_mails", tmp_path, job)
    assert_same_rows(result_df, run_sql(odd_dir, streams.STREAM_DAILY_SPAM_SHARE_SQL))


def test_term_totals(spark, odd_dir, tmp_path):
    job = partial(tallies.track_term_totals, spark, pace=ONE_FILE_AT_A_TIME)
    result_df = run_incrementally_with_crash(odd_dir, "mails", tmp_path, job)
    assert_same_rows(result_df, run_sql(odd_dir, streams.STREAM_TERM_TOTALS_SQL))


def test_model_quality_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    job = partial(tallies.track_model_quality, spark, pace=ONE_FILE_AT_A_TIME)
    result_df = run_incrementally_with_crash(odd_dir, "score_log", tmp_path, job)
    assert_same_rows(result_df, run_sql(odd_dir, streams.STREAM_MODEL_METRICS_SQL))
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
