"""Score login attempts by their deviation from the account's baseline behavior.

Each attempt is scored using only the account's earlier attempts, so scores are point-in-time
correct. Hours and IP addresses are learned from successful logins only, so failed attacks do not
skew the baseline. Each score component is a surprisal in bits: ``-log2`` of a smoothed frequency.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import utc_hour
from clickweir.operators.timeline import Timeline, Sum
from clickweir.plans.logins import SUCCEEDED
from clickweir.sources.tables import LOGIN_EVENTS
from clickweir.storage import materialize

PARTS_OF_DAY = 6
# An account with no history has a prior failure rate of 1 / PRIOR_ATTEMPTS.
PRIOR_ATTEMPTS = 5


def compute_anomaly_scores(logins: DataFrame) -> DataFrame:
    """Add ``hour_bits``, ``address_bits``, ``failure_bits`` and their sum ``score`` to attempts."""
    attempts = logins.filter(known("user_id", "ts")).withColumns(
        {
            "succeeded": F.expr(SUCCEEDED),
            "part": (utc_hour("ts") * PARTS_OF_DAY / 24).cast("int"),
        }
    )
    succeeded = F.col("succeeded")
    ip_history = Timeline.of(attempts, ["user_id", "ip"]).before(
        from_here=Sum(succeeded)
    )
    daypart_counts = {
        f"part_{n}": Sum(F.expr(f"succeeded and part = {n}"))
        for n in range(PARTS_OF_DAY)
    }
    user_history = Timeline.of(materialize(ip_history.rows), ["user_id"]).before(
        tries=Sum(F.lit(1)),
        successes=Sum(succeeded),
        failures=Sum(~succeeded),
        addresses=Sum(F.expr("succeeded and from_here = 0")),
        **daypart_counts,
    )
    surprisal_exprs = {
        "hour_bits": f"log2((successes + {PARTS_OF_DAY}) / (array({', '.join(daypart_counts)})[part] + 1))",
        # A known IP scores zero. A new IP is scored by the account's historical rate of new IPs.
        "address_bits": "if(from_here > 0, 0, log2((successes + 1) / (addresses + 0.5)))",
        "failure_bits": f"if(succeeded, 0, log2((tries + {PRIOR_ATTEMPTS}) / (failures + 1)))",
    }
    select_exprs = (f"{expr} as {name}" for name, expr in surprisal_exprs.items())
    scored = user_history.rows.selectExpr(*logins.columns, *select_exprs)
    return scored.withColumn("score", F.expr(" + ".join(surprisal_exprs)))


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored logins against each account's usual hours, IP addresses and failure rate."""
    return compute_anomaly_scores(LOGIN_EVENTS.read(spark, data_dir))
