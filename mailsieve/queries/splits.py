"""Queries that split the mail dataset and assign stored sequences to shards and batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsieve.functions.labels import not_ham, to_signed_label
from mailsieve.operators import splits
from mailsieve.queries import sql_parts as sql
from mailsieve.queries.inputs import load_labelled_mails
from mailsieve.sources.tables import load_table


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the mails with a fixed seed and assign the first 30% (rounded up) to test and the rest to train."""
    shuffled_df, n_mails = splits.shuffle_rows(
        load_labelled_mails(spark, data_dir).select("mail_id", "target"), "mail_id"
    )
    split = splits.split_by_position(
        shuffled_df, splits.compute_random_split_sizes(n_mails)
    )
    return split.rows.select("mail_id", "pos", "split_name", "target")


SPLIT_RANDOM_SQL = f"SELECT mail_id, pos, split_name, target FROM {sql.SPLIT_MAILS}"


def split_fixed_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random sample of 500 mails to train and the rest to test."""
    split = splits.fixed_train_split(load_labelled_mails(spark, data_dir), "mail_id")
    return split.rows.select(
        "mail_id", "split_name", to_signed_label(col("target")).alias("signed_target")
    )


SPLIT_FIXED_TRAIN_SQL = f"""
    SELECT mail_id, if(pos >= n - if(n > 500, 500, n // 2), 'train', 'test') AS split_name,
           2 * target - 1 AS signed_target
    FROM {sql.SPLIT_MAILS}
"""


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mails into train, validation and test in ``mail_id`` order, marking the last two as dropped."""
    mails_df = load_labelled_mails(spark, data_dir, not_ham).select("mail_id", "target")
    split = splits.three_way_split(mails_df, ["mail_id"], drop_last=2)
    return split.rows.select("mail_id", "pos", "split_name", "target")


SPLIT_THREE_WAY_SQL = f"""
    SELECT mail_id, pos,
           CASE WHEN pos < 4 * (4 * n // 5) // 5 THEN 'train' WHEN pos < 4 * n // 5 THEN 'validation'
                WHEN pos < n - 2 THEN 'test' ELSE 'dropped' END AS split_name,
           {sql.NOT_HAM} AS target
    FROM (SELECT *, row_number() OVER (ORDER BY mail_id) - 1 AS pos, count(*) OVER () AS n FROM mails)
"""


def shard_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of the stored sequences for testing and divide each split into three contiguous shards."""
    sharded_split = splits.assign_shards(_split_sequence_ids(spark, data_dir))
    return sharded_split.rows.select("seq_id", "split_name", "split_pos", "shard_no")


SHARD_CLIENTS_SQL = """
    WITH split AS (
        SELECT seq_id,
               if(row_number() OVER (ORDER BY seq_id DESC) <= count(*) OVER () // 5, 'test', 'train') AS split_name
        FROM mail_sequences
    ), placed AS (
        SELECT *, row_number() OVER (PARTITION BY split_name ORDER BY seq_id) - 1 AS split_pos,
               count(*) OVER (PARTITION BY split_name) AS m
        FROM split
    )
    SELECT seq_id, split_name, split_pos,
           CASE WHEN split_pos < m // 3 THEN 0 WHEN split_pos < 2 * m // 3 THEN 1 ELSE 2 END AS shard_no
    FROM placed
"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequences to mini-batches of 32 within each shard: shuffled for train, in ``seq_id`` order for test."""
    batched_df = splits.form_batches(_split_sequence_ids(spark, data_dir), "seq_id")
    return batched_df.select(
        "seq_id", "split_name", "shard_no", "batch_no", "slot_no", "batch_size"
    )


ASSIGN_BATCHES_SQL = f"""
    SELECT seq_id, split_name, shard_no, place // 32 AS batch_no, (place % 32)::INT AS slot_no,
           (count(*) OVER (PARTITION BY split_name, shard_no, place // 32))::INT AS batch_size
    FROM (SELECT *, row_number() OVER (PARTITION BY split_name, shard_no
                                       ORDER BY if(split_name = 'train', md5('13:' || seq_id), ''), seq_id) - 1 AS place
          FROM ({SHARD_CLIENTS_SQL}))
"""


def _split_sequence_ids(spark: SparkSession, data_dir: str) -> splits.Split:
    return splits.tail_split(
        load_table(spark, data_dir, "mail_sequences").select("seq_id"), ["seq_id"]
    )
