"""Convert a decision tree to a decision list: ordered, human-readable rules that a mail server can apply.

Most conditions on a tree path test for terms that the email lacks. These can be omitted if, at every split, the leaves
above the threshold are listed first: an email fails each earlier rule at the split where their paths diverge. A rule
therefore lists only the terms that must be present, and the first matching rule identifies the email's leaf.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    explode,
    struct,
    when,
)

from mailsieve.models.tree_splits import LEAF
from mailsieve.models.trees import root_ids
from mailsieve.operators.balance import get_shuffle_parallelism
from mailsieve.operators.lookup import Lookup
from mailsieve.operators.ordering import number_rows
from mailsieve.storage import materialize


def build_decision_list(
    nodes_df: DataFrame, n_trees: int = 1, term_col: str = "term_id"
) -> DataFrame:
    """Return one rule per leaf.

    The columns are ``rule_no``, ``root_id``, ``leaf_id``, ``depth``, ``terms``, ``thresholds``, ``n_mails`` and
    ``n_spam``. A rule matches if the email's value for each of its terms exceeds the corresponding threshold. Rules are
    numbered from 1, tree by tree, and each tree's last rule has no terms. ``term_col`` is the column of ``nodes_df``
    that identifies a term.
    """
    paths_df = _compute_root_paths(nodes_df, root_ids(n_trees), term_col)
    leaves_df = (
        nodes_df.filter(col("term_id") == LEAF)
        .select("node_id", "n_mails", "n_spam")
        .join(paths_df, "node_id")
    )
    # Where two paths diverge, the below-threshold one sorts last: its next above-threshold branch or leaf is deeper.
    sort_keys = ["top", array_append("rises", col("depth"))]
    return number_rows(leaves_df, sort_keys, "rule_no", start=1).rows.selectExpr(
        "rule_no",
        "top AS root_id",
        "node_id AS leaf_id",
        "depth",
        "passed.term AS terms",
        "passed.threshold AS thresholds",
        "n_mails",
        "n_spam",
    )


def _compute_root_paths(
    nodes_df: DataFrame, roots: list[int], term_col: str
) -> DataFrame:
    """Return each node's path from its root ``top``: ``depth``, the conditions ``passed``, and their depths ``rises``.

    Uses pointer jumping: each self-join prepends the path of the ancestor ``top``, doubling the path length, so a
    thousand levels take ten joins. Below-threshold branches are only counted, since storing them would take space
    quadratic in the length of a chain.
    """
    condition = struct(col(term_col).alias("term"), "threshold").alias("test")
    is_root = col("node_id").isin(roots)
    is_split = col("term_id") != LEAF
    branches = array_compact(
        array(when(is_root, ""), when(is_split, "a"), when(is_split, "b"))
    )
    paths_df = nodes_df.select(
        "node_id", "first_child", condition, explode(branches).alias("turns")
    ).selectExpr(
        "if(turns = '', node_id, first_child + int(turns = 'a')) AS node_id",
        "node_id AS top",
        "length(turns) AS depth",
        "array_repeat(0, int(turns = 'a')) AS rises",
        "slice(array(test), 1, int(turns = 'a')) AS passed",
    )
    reaches_root = col("top").isin(roots)
    while not (paths_df := materialize(paths_df)).filter(~reaches_root).isEmpty():
        ancestor_lookup = Lookup(
            paths_df.toDF(
                "top", "upper_top", "upper_depth", "upper_rises", "upper_passed"
            ),
            "top",
        )
        extended_df = ancestor_lookup.join(paths_df.filter(~reaches_root)).selectExpr(
            "node_id",
            "upper_top",
            "upper_depth + depth",
            "upper_rises || transform(rises, rise -> upper_depth + rise)",
            "upper_passed || passed",
        )
        # A union keeps the partitions of both inputs, so coalesce to stop their count doubling on every iteration.
        paths_df = (
            paths_df.filter(reaches_root)
            .union(extended_df)
            .coalesce(get_shuffle_parallelism(nodes_df))
        )
    return paths_df
