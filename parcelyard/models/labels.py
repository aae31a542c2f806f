"""Models for shipping label cost, broker rejection and transit time.

The cost and transit models require the flags added by ``routing.with_zip_list_flags``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    regexp_replace,
    sqrt,
    when,
)

from parcelyard.analytics.orders import majority_states
from parcelyard.functions.addresses import address_issue_names, is_po_box
from parcelyard.functions.parcels import billed_pounds
from parcelyard.functions.text import zip3
from parcelyard.models.predictor import Predictor, feature_cross
from parcelyard.operators.joins import join_lookup

PARCEL_COLUMNS = ("carrier", "service", "postal_zone", "weight_oz", "zip")
SIZE_COLUMNS = ("package_length", "package_width", "package_height")

# Defaults imputed when a parcel's weight or zone is null or not positive.
_USUAL_POUNDS, _USUAL_ZONE = 2, 4


def label_cost() -> Predictor:
    """Model each tariff's label cost as a smooth function of zone and billed weight, plus area surcharges.

    Samples are weighted to minimise relative error, so occasional overbilled labels have little influence.
    """
    pounds = _positive_or_default(billed_pounds(col("weight_oz")), _USUAL_POUNDS)
    zone = _zone()
    log_max_dimension = log1p(greatest(*SIZE_COLUMNS))
    return Predictor(
        target=col("cost"),
        traits=_route_features(),
        measures=[
            pounds,
            sqrt(pounds),
            zone,
            zone * pounds,
            zone * sqrt(pounds),
            log_max_dimension,
        ],
        weight=F.pow(greatest("cost", lit(1)), -2),
    )


def transit_days() -> Predictor:
    """Model transit time with an intercept and zone slope per service, plus a delay for remote areas."""
    return Predictor(
        target=col("transit_days"), traits=_route_features(), measures=[_zone()]
    )


class AddressPredictor(Predictor):
    """A predictor that also learns each ZIP3's majority state and exposes it to features as ``usual_state``."""

    def train(self, df: DataFrame, model_dir: str) -> None:
        majority_states(df).select("zip3", "usual_state").write.parquet(
            f"{model_dir}/states"
        )
        super().train(self._with_usual_state(df, model_dir), model_dir)

    def score(self, df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        return (
            super()
            .score(self._with_usual_state(df, model_dir), model_dir, output_col)
            .select(*df.columns, output_col)
        )

    @staticmethod
    def _with_usual_state(df: DataFrame, model_dir: str) -> DataFrame:
        states = df.sparkSession.read.schema("zip3 string, usual_state string").parquet(
            f"{model_dir}/states"
        )
        return join_lookup(df.withColumn("zip3", zip3("zip")), states, "zip3")


def rejection() -> Predictor:
    """Build a classifier for ``rejected`` using only address format features, which are known in advance."""
    address = col("address1")
    return AddressPredictor(
        target=col("rejected"),
        traits={
            "issues": array_join(address_issue_names(address), " "),
            "po_box": is_po_box(address),
            "street_form": regexp_replace(_text_shape(lower(address)), r"(.)\1+", "$1"),
            "state_form": _text_shape(col("state")),
            "zip_form": _text_shape(col("zip")),
            "state_fits": col("state") == col("usual_state"),
            "missing": feature_cross(*map(isnull, ("recipient", "address2", "city"))),
        },
    )


def _route_features() -> dict[str, Column]:
    return {
        "service": col("service"),
        "tariff": feature_cross("carrier", "service"),
        "area": feature_cross("carrier", "in_remote", "in_das"),
    }


def _zone() -> Column:
    return _positive_or_default(col("postal_zone"), _USUAL_ZONE)


def _positive_or_default(value: Column, default: int) -> Column:
    return when(value > 0, value).otherwise(default)


def _text_shape(text: Column) -> Column:
    """Replace ASCII uppercase letters with ``A``, lowercase letters with ``a`` and digits with ``9``."""
    for pattern, replacement in (("[A-Z]", "A"), ("[a-z]", "a"), ("[0-9]", "9")):
        text = regexp_replace(text, pattern, replacement)
    return text
