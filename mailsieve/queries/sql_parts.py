"""DuckDB expressions and subqueries shared by the ``*_SQL`` statements."""

from mailsieve.functions.text import digit_ranges

WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
IS_SPAM = "coalesce(label = 'spam', false)::INT"
NOT_HAM = "coalesce(label <> 'ham', true)::INT"
LENGTH = "length(coalesce(email, ''))::INT"
WORDS = r"regexp_extract_all(lower(coalesce(email, '')), '[^ \t\n!-&(-/:-@\[-`{-~]+')"
NORMALIZED_WORDS = f"regexp_extract_all(regexp_replace(lower(coalesce(email, 'nan')), '[^a-z{WHITE_SPACE}]', '', 'g'), '[a-z]+')"
STRIPPED = (
    f"regexp_replace(coalesce(email, ''), '[[:punct:]{digit_ranges()}]', '', 'g')"
)
COUNTING_STOP_WORDS = "(SELECT word FROM stop_words WHERE list_name = 'counting')"
MESSAGES = "(SELECT DISTINCT * FROM inbox_mails)"


def terms(text_expr: str = "email") -> str:
    """Build an expression that tokenizes text into lowercase terms of two or more word characters."""
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"


def pieces(text_expr: str) -> str:
    """Build an expression that splits text on whitespace."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[^{WHITE_SPACE}]+')"


def shuffle_split_sql(relation: str, key_col: str) -> str:
    """Build a subquery that adds the seeded shuffle position ``pos``, row count ``n`` and 70/30 ``split_name``."""
    return f"""(
        SELECT *, CASE WHEN pos < (3 * n + 9) // 10 THEN 'test' ELSE 'train' END AS split_name
        FROM (SELECT *, row_number() OVER (ORDER BY md5('13:' || {key_col}), {key_col}) - 1 AS pos, count(*) OVER () AS n
              FROM {relation})
    )"""


def cleaned(relation: str) -> str:
    """Build a subquery that adds ``stripped`` and ``cleaned`` columns derived from ``email``."""
    return f"""(
        SELECT *, coalesce(array_to_string(list_filter(
            {pieces("stripped")},
            lambda w: w <> 'Subject' AND NOT list_contains(stop_list, lower(w))), ' '), '') AS cleaned
        FROM (SELECT *, {STRIPPED} AS stripped,
                     (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'cleaning') AS stop_list
              FROM {relation})
    )"""


LABELLED_MAILS = f"(SELECT *, {IS_SPAM} AS target FROM mails)"
SPLIT_MAILS = shuffle_split_sql(LABELLED_MAILS, "mail_id")
