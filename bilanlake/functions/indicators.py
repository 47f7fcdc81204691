"""Financial rules for a statement: margins, bands, alerts and the risk score.

The dashboard depends on these exact labels and thresholds, so do not change them; ranges use an en
dash. Every comparison with NaN is false, so NaN triggers no alert and falls in a scale's last band.

Each indicator group is a read-only mapping from output column to expression, for ``withColumns``.
It is cached per process, since expressions are immutable and not tied to a session.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import add, le, lt
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from bilanlake.functions.numeric import above, at_least, null_to_false
from bilanlake.schemas import (
    CASH_CYCLE_DAYS,
    CUSTOMER_DAYS,
    DEBT,
    EQUITY,
    LIQUIDITY,
    NET_INCOME,
    OPERATING_MARGIN,
    REPAYMENT_YEARS,
    REVENUE,
    SELF_FINANCING,
    STOCK_DAYS,
    SUPPLIER_DAYS,
    WORKING_CAPITAL_DAYS,
)

UNCLASSIFIED = "NON CLASSE"
CRITICAL = "Critique"
HIGH_RISK = "ÉLEVÉ"
POINTS_PER_ALERT = 20

Comparison = Callable[[Column, float], Column]


@dataclass(frozen=True)
class Scale:
    """Ordered bands for bucketing a metric. The first matching band determines the label."""

    bands: Sequence[tuple[Comparison, float, str]]
    otherwise: str
    missing: str = UNCLASSIFIED

    def label(self, value: Column) -> Column:
        """Return the label of the band that the value falls in."""
        case_expr = when(value.isNull(), self.missing)
        for compare, threshold, label in self.bands:
            case_expr = case_expr.when(compare(value, threshold), label)
        return case_expr.otherwise(self.otherwise)


OPERATING_MARGIN_CLASSES = Scale(
    [
        (lt, 0, "<0%"),
        (lt, 5, "0–5%"),
        (lt, 10, "5–10%"),
        (lt, 15, "10–15%"),
        (lt, 20, "15–20%"),
    ],
    otherwise=">20%",
    missing=">20%",
)
SELF_FINANCING_CLASSES = Scale(
    [(lt, 2, "<2%"), (lt, 4, "2–4%"), (lt, 6, "4–6%"), (lt, 8, "6–8%")], otherwise=">8%"
)
LIQUIDITY_ZONES = Scale(
    [(lt, 1, "RISQUE"), (lt, 1.5, "VIGILANCE")], otherwise="CONFORTABLE"
)
REPAYMENT_ZONES = Scale(
    [(le, 3, "CONFORTABLE"), (le, 5, "VIGILANCE")], otherwise="RISQUE"
)
WORKING_CAPITAL_ZONES = Scale(
    [(lt, 0, "BFR NÉGATIF (RESSOURCE)"), (le, 30, "MODÉRÉ"), (le, 60, "ÉLEVÉ")],
    otherwise="TRÈS ÉLEVÉ",
)
WORKING_CAPITAL_CLASSES = Scale(
    [(lt, -10, "<-10 j"), (lt, 0, "-10–0 j"), (lt, 20, "0–20 j"), (lt, 40, "20–40 j")],
    otherwise=">40 j",
    missing=">40 j",
)
STOCK_ZONES = Scale([(le, 30, "RAPIDE"), (le, 60, "NORMAL")], otherwise="LENT")
PAYMENT_TERM_ZONES = Scale([(le, 30, "COURT"), (le, 60, "NORMAL")], otherwise="LONG")
RISK_CLASSES = Scale([(lt, 25, "FAIBLE"), (lt, 60, "MOYEN")], otherwise=HIGH_RISK)
RISK_SIGNALS = Scale(
    [(above, 70, CRITICAL), (above, 40, "Vigilance")], otherwise="OK", missing="OK"
)

# Alerts that count towards the risk score. The debt and equity thresholds are looser here than in
# their early-warning flags, and a net loss does not affect the score.
HARD_ALERTS: Sequence[tuple[str, Comparison, float]] = (
    (DEBT, above, 150),
    (EQUITY, lt, 15),
    (LIQUIDITY, lt, 1),
    (REPAYMENT_YEARS, above, 5),
    (WORKING_CAPITAL_DAYS, above, 60),
)


def solvency_zone(debt: Column, equity: Column) -> Column:
    """Return the best solvency zone that both the debt and equity ratios qualify for."""
    return (
        when(debt.isNull() | equity.isNull(), UNCLASSIFIED)
        .when((debt <= 80) & at_least(equity, 25), "SAIN")
        .when((debt <= 150) & at_least(equity, 15), "VIGILANCE")
        .otherwise("RISQUE ÉLEVÉ")
    )


@cache
def profitability() -> Mapping[str, Column]:
    """Return expressions for margins as fractions of revenue, margin bands and the loss alert."""
    return MappingProxyType(
        {
            "marge_brute_sur_ca": try_divide("marge_brute", REVENUE),
            "resultat_net_sur_ca": try_divide(NET_INCOME, REVENUE),
            "classe_marge_ebe": OPERATING_MARGIN_CLASSES.label(col(OPERATING_MARGIN)),
            "classe_caf_sur_ca": SELF_FINANCING_CLASSES.label(col(SELF_FINANCING)),
            "alerte_resultat_net_negatif": null_to_false(col(NET_INCOME) < 0),
        }
    )


@cache
def solvency() -> Mapping[str, Column]:
    """Return expressions for the solvency zone and the debt and equity early-warning flags."""
    debt, equity = col(DEBT), col(EQUITY)
    has_high_debt = null_to_false(above(debt, 80))
    has_low_equity = null_to_false(equity < 20)
    return MappingProxyType(
        {
            "zone_solvabilite": solvency_zone(debt, equity),
            "alerte_endettement_flag": has_high_debt,
            "alerte_autonomie_flag": has_low_equity,
            "alerte_solvabilite": has_high_debt | has_low_equity,
        }
    )


@cache
def liquidity() -> Mapping[str, Column]:
    """Return zone and alert expressions for short-term liquidity and years to repay debt."""
    current_ratio = col(LIQUIDITY)
    repayment_years = col(REPAYMENT_YEARS)
    return MappingProxyType(
        {
            "zone_liquidite": LIQUIDITY_ZONES.label(current_ratio),
            "alerte_liquidite_flag": null_to_false(current_ratio < 1),
            "zone_capacite_remboursement": REPAYMENT_ZONES.label(repayment_years),
            "alerte_remboursement_flag": null_to_false(above(repayment_years, 5)),
        }
    )


@cache
def working_capital() -> Mapping[str, Column]:
    """Return expressions for the cash cycle and working-capital, stock and payment-term bands."""
    working_capital_days, stock_days, customer_days, supplier_days = map(
        col, (WORKING_CAPITAL_DAYS, STOCK_DAYS, CUSTOMER_DAYS, SUPPLIER_DAYS)
    )
    return MappingProxyType(
        {
            CASH_CYCLE_DAYS: stock_days + customer_days - supplier_days,
            "zone_bfr_jours": WORKING_CAPITAL_ZONES.label(working_capital_days),
            "alerte_bfr": null_to_false(above(working_capital_days, 60)),
            "classe_bfr_jours": WORKING_CAPITAL_CLASSES.label(working_capital_days),
            "zone_rotation_stocks": STOCK_ZONES.label(stock_days),
            "zone_credit_clients": PAYMENT_TERM_ZONES.label(customer_days),
            "zone_credit_fournisseurs": PAYMENT_TERM_ZONES.label(supplier_days),
        }
    )


@cache
def hard_alert_count() -> Column:
    """Count the hard alerts that a statement triggers. The result is never null."""
    flags = (
        null_to_false(compare(col(name), threshold)).cast("long")
        for name, compare, threshold in HARD_ALERTS
    )
    return reduce(add, flags)


def score() -> Column:
    """Return a statement's risk score, from 0 to 100."""
    return hard_alert_count() * POINTS_PER_ALERT
