"""Linear models that are robust to outliers.

Each column is centred on its training median and clipped to a few interquartile ranges around it,
so a value in the wrong unit has no more influence than any other large value. Null, NaN and
infinite values are imputed with the median. Fitting takes a few aggregation passes regardless of
row count, and a fitted model is a column expression, so scoring is a plain projection.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, exp, expr, isnotnull, lit

from bilanlake.functions.numeric import clamp, is_finite
from bilanlake.operators.histograms import approx_quantiles

# Values are clipped to this many interquartile ranges on either side of the median.
USUAL_RANGE = 2.5
_MIN_SPREAD = 1e-100
_MIN_WEIGHT = 1e-6

# The ridge penalty is this divided by the row count, so regularization weakens with more data.
PRIOR_STRENGTH = {"binomial": 100.0, "gaussian": 0.5}

# The trusted feature is scaled by this factor, which divides its penalty by the factor squared.
CLIP_LIMIT = 3.0


@dataclass(frozen=True)
class _UsualRange:
    """Robust scaling parameters for one column, estimated from the training data."""

    name: str
    median: float
    half_width: float

    @property
    def offset(self) -> str:
        """SQL for the offset from the median, scaled so that the clipping bounds are -1 and 1."""
        return f"(`{self.name}` - ({self.median!r}D)) * {1 / self.half_width!r}D"

    @property
    def confined(self) -> str:
        """SQL for the scaled offset clipped to [-1, 1], or 0 for a null or non-finite value."""
        is_finite_sql = f"abs(double(`{self.name}`)) < double('inf')"
        return f"IF({is_finite_sql}, least(greatest({self.offset}, -1D), 1D), 0D)"


class Trainer:
    """Fits models on training data, after computing the columns' scaling parameters in one pass."""

    def __init__(self, training_df: DataFrame, columns: Sequence[str]):
        self._training = training_df
        self._ranges = {}
        quartiles = (
            approx_quantiles(training_df, columns, [0.25, 0.5, 0.75]).first().quantiles
        )
        for name, column_quartiles in zip(columns, quartiles):
            q1, median, q3 = column_quartiles or (0.0, 0.0, 0.0)
            iqr = q3 - q1 if _MIN_SPREAD < q3 - q1 < 1 / _MIN_SPREAD else 1.0
            self._ranges[name] = _UsualRange(name, median, USUAL_RANGE * iqr)

    def probability(
        self, label: str, features: Sequence[str], trusted: str | None = None
    ) -> Column:
        """Fit a logistic regression on labelled rows and return the probability of a true label.

        The ``trusted`` feature is regularized less, so small samples rely on it instead of noise.
        Falls back to the Laplace-smoothed positive rate unless both classes are present.
        """
        labelled = self._training.filter(isnotnull(label))
        count, positives = labelled.agg(F.count("*"), count_if(label)).first()
        if positives in (0, count):
            return lit((positives + 1) / (count + 2))
        examples = labelled.selectExpr(
            "*", f"double(`{label}`) AS _label", "1D AS _weight"
        )
        return 1 / (1 + exp(-self._fit(examples, count, features, "binomial", trusted)))

    def typical_value(self, target: str, features: Sequence[str]) -> Column:
        """Return a finite least-squares prediction of ``target``, or 0 if it has no finite values.

        Outlying targets are clipped and down-weighted by their squared distance from the median.
        """
        labelled = self._training.filter(is_finite(target))
        target_range = self._ranges[target]
        count = labelled.count()
        if not count:
            return lit(0.0)
        examples = labelled.selectExpr(
            "*",
            f"{target_range.confined} AS _label",
            f"greatest(pow(greatest(abs({target_range.offset}), 1D), -2), {_MIN_WEIGHT}) AS _weight",
        )
        offset = clamp(self._fit(examples, count, features, "gaussian"), -1.0, 1.0)
        return offset * target_range.half_width + target_range.median

    def _fit(
        self,
        examples: DataFrame,
        count: int,
        features: Sequence[str],
        family: str,
        trusted: str | None = None,
    ) -> Column:
        """Fit a generalized linear model and return its linear predictor as a column."""
        scale_sql = {trusted: f" * {CLIP_LIMIT}D"}
        feature_exprs = [
            self._ranges[name].confined + scale_sql.get(name, "") for name in features
        ]
        vector = array_to_vector(array(*map(expr, feature_exprs))).alias("features")
        model = GeneralizedLinearRegression(
            family=family,
            labelCol="_label",
            weightCol="_weight",
            regParam=PRIOR_STRENGTH[family] / count,
            tol=1e-2,
        ).fit(examples.select(vector, "_label", "_weight"))
        terms = [
            f"({weight!r}D) * {term}"
            for weight, term in zip(model.coefficients.tolist(), feature_exprs)
        ]
        return expr(" + ".join([f"{model.intercept!r}D", *terms]))
