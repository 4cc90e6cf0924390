"""When a lookup table is too large to broadcast, each input row is enriched with the entries for its rare keys."""

from pyspark.sql.functions import col

from mailsieve.operators.lookup import Lookup
from mailsieve.runtime import create_small_dataframe


def test_row_without_rare_keys_gets_empty_array_instead_of_null(spark, nothing_fits):
    vocabulary = Lookup(
        create_small_dataframe(spark, [("known", 0)], "term string, term_id bigint"),
        "term",
    )
    mails_df = create_small_dataframe(
        spark,
        [(1, ["known"]), (2, ["other"]), (3, [])],
        "mail int, terms array<string>",
    )
    enriched_df = vocabulary._supply_rare_keys(mails_df, ["mail"], col("terms"))[1]
    assert dict(enriched_df.select("mail", "_rare").collect()) == {
        1: [("known", 0)],
        2: [],
        3: [],
    }
