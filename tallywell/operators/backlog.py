"""ICE and RICE prioritization of growth hypotheses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import as_double, safe_divide
from tallywell.operators.ordering import with_ranks


def prioritize_hypotheses(hypotheses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score and rank hypotheses using ``reach``, ``impact``, ``confidence`` and ``effort``.

    ``ice`` is ``impact * confidence / effort``, and ``rice`` also multiplies by ``reach``.
    Each score uses a single division, so equal fractions tie exactly.
    """
    expected_impact = as_double("impact") * F.col("confidence")
    scored = hypotheses.withColumns(
        {
            "ice": safe_divide(expected_impact, "effort"),
            "rice": safe_divide(expected_impact * F.col("reach"), "effort"),
        }
    )
    return with_ranks(scored, ["ice", "rice"], by, method="leaderboard")
