"""Anomaly detection for responses that pass validation.

Each response is summarised as *measurements*: its record count and, for each field, the null rate and the minimum,
maximum and typical (log-scale mean) value. The *baseline* holds each measurement's usual level and spread per
endpoint, estimated from quantiles so that it is robust to the outliers it is meant to detect.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ENDPOINTS, Field
from quayside.functions.dates import seconds_between
from quayside.functions.records import RecordExpressions
from quayside.functions.sql import array, literal, switch
from quayside.operators.responses import parse_responses
from quayside.sinks.outputs import replace_table
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize, new_scratch_path

# Measurements at least this many standard deviations from the baseline are flagged.
THRESHOLD = 5.0

# Lower bound on the log-scale spread, so small changes in a previously constant field are not flagged.
MIN_SPREAD = 0.25

# Quantiles computed for each series, and the absolute standard normal z-scores of those below the median.
_QUANTILES = [step / 20 for step in range(1, 20)]
_MEDIAN_INDEX = len(_QUANTILES) // 2
_NORMAL_Z_SCORES = [
    -NormalDist().inv_cdf(quantile) for quantile in _QUANTILES[:_MEDIAN_INDEX]
]

_SERIES_KEYS = ["endpoint", "field_name", "measure"]


def _to_signed_log(value: str) -> str:
    """Return SQL for a signed log transform, used because counts and amounts vary multiplicatively."""
    return f"signum({value}) * log1p(abs({value}))"


def _from_signed_log(log_value: str) -> str:
    return f"signum({log_value}) * expm1(abs({log_value}))"


def _field_magnitudes(record: RecordExpressions) -> dict[str, str]:
    """Return SQL mapping each field to a number: string length, timestamp age in days at fetch time, or its value."""

    def to_magnitude(field: Field) -> str:
        value = record.value(field.column)
        age_days = f"double({seconds_between(value, 'fetched_at')}) / 86400"
        expr_by_type = {"string": f"length({value})", "timestamp_ntz": age_days}
        return f"double({expr_by_type.get(field.type.sql_type, value)})"

    return {"magnitudes": array(map(to_magnitude, record.endpoint.fields))}


def measure_responses(responses: DataFrame) -> DataFrame:
    """Compute measurements for non-empty responses whose records are all valid, without a shuffle."""
    field_names = switch(
        "endpoint",
        {e.name: array(literal(f.sent_name) for f in e.fields) for e in ENDPOINTS},
    )
    log_mean = f"try_divide(aggregate(filled, 0D, (total, x) -> total + {_to_signed_log('x')}), size(filled))"
    id_columns = ["response_id", "endpoint", "fetched_at"]
    return (
        parse_responses(responses, ENDPOINTS, _field_magnitudes)
        .filter("size(records) > 0 AND NOT array_contains(records.is_valid, false)")
        .selectExpr(
            *id_columns,
            "size(records) AS records",
            f"""posexplode(transform({field_names}, (name, i) -> named_struct(
                'name', name, 'filled', array_compact(transform(records, r -> r.magnitudes[i]))))) AS (place, field)""",
        )
        .selectExpr(*id_columns, "records", "place", "field.*")
        .selectExpr("*", f"{log_mean} AS typical")
        .selectExpr(
            *id_columns,
            "records",
            f"""stack(5,
                '', 'record_count', if(place = 0, double(records), NULL),
                name, 'null_rate', 1 - size(filled) / records,
                name, 'lowest', array_min(filled),
                name, 'highest', array_max(filled),
                name, 'typical', {_from_signed_log("typical")}
            ) AS (field_name, measure, observed)""",
        )
        .filter("observed IS NOT NULL")
    )


def fit_baseline(measurements: DataFrame) -> DataFrame:
    """Compute baseline statistics with one row per endpoint, field and measure (a few hundred rows at most).

    Most series are skewed, so the spread is estimated separately below and above the median. It uses the outermost
    quantiles that exclude a measurement at each end, and is inflated for shorter histories.
    """
    tail_idx = f"int(least({len(_QUANTILES) + 1} DIV history, {_MEDIAN_INDEX - 1}))"

    def estimate_spread(low_idx: str, high_idx: str) -> str:
        z_score = f"{array(f'{z}D' for z in _NORMAL_Z_SCORES)}[{tail_idx}]"
        return f"greatest((levels[{high_idx}] - levels[{low_idx}]) / {z_score}, {MIN_SPREAD}D) * (1 + 5 / history)"

    return (
        measurements.groupBy(*_SERIES_KEYS)
        .agg(
            F.expr("count(1) AS history"),
            F.expr(
                f"percentile_approx({_to_signed_log('observed')}, {array(map(str, _QUANTILES))}) AS levels"
            ),
            F.expr(
                "if(measure = 'null_rate', (sum(observed * records) + 1) / (sum(records) + 2), NULL) AS null_rate"
            ),
        )
        .selectExpr(
            "* EXCEPT (levels)",
            f"levels[{_MEDIAN_INDEX}] AS level",
            f"{estimate_spread(tail_idx, str(_MEDIAN_INDEX))} AS spread_below",
            f"{estimate_spread(str(_MEDIAN_INDEX), f'{2 * _MEDIAN_INDEX} - {tail_idx}')} AS spread_above",
        )
    )


def flag_anomalies(measurements: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the measurements far from the baseline, with the ``usual`` value and their signed ``deviations``.

    Their ``finding`` is 'unusual'. Outliers cannot be identified in a series that has fewer than three measurements
    or is missing from the baseline, so those rows are returned as 'not_judged' rather than passing silently.

    Null rates are scored by binomial deviance, so two nulls in three records are less significant than two hundred
    in three hundred. Minimums are only flagged when too low, and maximums only when too high.
    """
    residual = f"({_to_signed_log('observed')} - level)"
    kl_divergence = """if(observed > 0, observed * ln(observed / null_rate), 0)
        + if(observed < 1, (1 - observed) * ln((1 - observed) / (1 - null_rate)), 0)"""
    deviations = f"""if(
        measure = 'null_rate',
        signum(observed - null_rate) * sqrt(2 * records * greatest({kl_divergence}, 0)),
        {residual} / if({residual} < 0, spread_below, spread_above))"""
    is_anomaly = f"abs(deviations) >= {THRESHOLD} AND measure != if(deviations > 0, 'lowest', 'highest')"
    return (
        measurements.join(F.broadcast(baseline), _SERIES_KEYS, "left")
        .selectExpr(
            *measurements.columns,
            f"coalesce(null_rate, {_from_signed_log('level')}) AS usual",
            f"if(history >= 3, {deviations}, NULL) AS deviations",
            "if(history >= 3, 'unusual', 'not_judged') AS finding",
        )
        .filter(f"deviations IS NULL OR {is_anomaly}")
    )


def detect_unusual_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a baseline for each endpoint, then return the anomalous measurements of valid responses."""
    measurements = materialize(
        measure_responses(Dataset(spark, data_dir).responses()), "measurements"
    )
    baseline = replace_table(
        fit_baseline(measurements), output or new_scratch_path(spark, "load-baseline")
    )
    return flag_anomalies(measurements, baseline)
