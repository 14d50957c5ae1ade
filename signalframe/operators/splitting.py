"""Feature table cleaning and chronological train/test splits per series."""

from pyspark.sql import DataFrame

from signalframe.config import DEFAULTS
from signalframe.functions.numeric import double_literal, safe_divide
from signalframe.functions.windows import DAILY, Series
from signalframe.operators.features import add_features
from signalframe.operators.packed import pack_histories, unpack_histories
from signalframe.operators.relational import aggregate, with_columns

# A row is usable for training once its longest window has warmed up and its forward returns are available.
REQUIRED_COLUMNS = ("ma_30", "pct_change_30d", "future_return_7d", "future_return_30d")

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"

_COMPLETE_ROW_FILTER = " AND ".join(
    f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS
)


def split_chronologically(
    features: DataFrame,
    train_share: float = DEFAULTS.training.train_share,
    series: Series = DAILY,
) -> DataFrame:
    """Drop incomplete rows, index the rest from 0 and mark the earliest ``train_share`` of each series as ``train``."""
    return with_columns(
        features.filter(_COMPLETE_ROW_FILTER),
        {
            "row_index": series.row_index(),
            "split": split_name_expr(
                series.row_index(), series.overall("count(*)"), train_share
            ),
        },
    )


def add_split_column(
    signals: DataFrame, train_share: float = DEFAULTS.training.train_share
) -> DataFrame:
    """Add the same ``split`` column as ``split_chronologically`` to daily signals.

    Incomplete rows are kept, with a null split, because they are needed as window lookback.
    """
    count_expr = f"count_if({_COMPLETE_ROW_FILTER})"
    split = split_name_expr(
        f"{DAILY.running(count_expr)} - 1", DAILY.overall(count_expr), train_share
    )
    return add_features(signals, horizons=[30]).selectExpr(
        *signals.columns, f"IF({_COMPLETE_ROW_FILTER}, {split}, NULL) AS split"
    )


def build_test_features(
    signals: DataFrame, train_share: float = DEFAULTS.training.train_share
) -> DataFrame:
    """Return the label and model inputs for the daily test rows. Identifying those rows needs only cheap columns."""
    daily_df = add_split_column(signals, train_share).selectExpr(
        *DAILY.identity, DAILY.price, "buy", f"{TEST_FILTER} AS is_test"
    )
    return unpack_histories(pack_histories(daily_df, "is_test").drop("is_test"))


def split_name_expr(row_index: str, n_rows: str, train_share: float) -> str:
    """Return a SQL expression that assigns ``train`` or ``test`` to the row at ``row_index`` of ``n_rows``."""
    return f"IF({row_index} < {_train_size_expr(n_rows, train_share)}, 'train', 'test')"


def build_cleaning_report(
    features: DataFrame,
    train_share: float = DEFAULTS.training.train_share,
    series: Series = DAILY,
) -> DataFrame:
    """Report, per series, how many rows ``split_chronologically`` drops and the resulting train and test sizes."""
    counts = aggregate(
        features,
        series.keys,
        {"n_before": "count(*)", "n_after": f"count_if({_COMPLETE_ROW_FILTER})"},
    )
    return counts.selectExpr(
        "*",
        "n_before - n_after AS n_removed",
        f"{_train_size_expr('n_after', train_share)} AS n_train",
        "n_after - n_train AS n_test",
        f"{safe_divide('n_train', 'n_after')} AS train_share",
        f"{safe_divide('n_test', 'n_after')} AS test_share",
    )


def compute_label_balance(split_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute the row count and share of each label per series and split."""
    counts = aggregate(split_df, [*series.keys, "split", "buy"], {"n_rows": "count(*)"})
    per_split = Series(keys=(*series.keys, "split"), order=("buy",))
    return with_columns(
        counts, {"label_share": f"n_rows / {per_split.overall('sum(n_rows)')}"}
    )


def _train_size_expr(n_rows: str, train_share: float) -> str:
    return f"floor({n_rows} * {double_literal(train_share)})"
