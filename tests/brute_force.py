"""Brute-force, single-node reference implementations of the distributed jobs."""

from collections import defaultdict

import numpy as np
import pytest

MAIN_RATIOS = [
    "marge_ebe",
    "taux_d_endettement",
    "autonomie_financiere",
    "ratio_de_liquidite",
    "poids_bfr_exploitation_sur_ca_jours",
]


def clip(sample):
    """Apply iterative three-sigma clipping.

    Return the sizes before and after, the iteration count, and the remaining mean, min and max.
    """
    values, iterations = np.asarray(sample), 0
    while (
        is_outlier := np.abs(values - values.mean()) > 3 * values.std() + 1e-9
    ).any():
        values = values[~is_outlier]
        iterations = iterations + 1
    return [
        len(sample),
        len(values),
        iterations,
        values.mean(),
        values.min(),
        values.max(),
    ]


def profiles(latest_statements):
    """Map each SIREN to its sector and percentile-rank vector, given a pandas DataFrame."""
    companies = latest_statements[
        np.isfinite(latest_statements[MAIN_RATIOS]).all(axis=1)
    ]
    vectors = (companies[MAIN_RATIOS].rank(method="min") - 1).to_numpy() / len(
        companies
    )
    return dict(zip(companies.siren, zip(companies.secteur_activite, vectors)))


def assert_nearest_neighbours(points, actual_rows, count):
    """Assert that sorted (key, rank, neighbour, distance) rows match exact k-NN in each group."""
    vectors_by_group = defaultdict(list)
    neighbours = defaultdict(list)
    for group, vector in points.values():
        vectors_by_group[group].append(vector)
    for key, *result in actual_rows:
        neighbours[key].append(result)
    assert neighbours.keys() <= points.keys()
    for key, (group, vector) in points.items():
        expected = np.sort(
            np.linalg.norm(np.array(vectors_by_group[group]) - vector, axis=1)
        )[1 : count + 1]
        assert [rank for rank, _, _ in neighbours[key]] == list(
            range(1, len(expected) + 1)
        )
        assert (
            len({key, *(neighbour for _, neighbour, _ in neighbours[key])})
            == len(expected) + 1
        )
        for (_, neighbour, distance), expected_distance in zip(
            neighbours[key], expected
        ):
            assert points[neighbour][0] == group
            assert distance == pytest.approx(expected_distance, abs=1e-12)
            assert distance == pytest.approx(
                np.linalg.norm(points[neighbour][1] - vector), abs=1e-12
            )


def best_k_means_cost(vectors, k, runs=10):
    """Return the lowest sum of squared distances across converged runs of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = rng.choice(np.unique(vectors, axis=0), k, replace=False)
        previous_labels = None
        while True:
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            if np.array_equal(labels, previous_labels):
                break
            centroids = np.array(
                [
                    vectors[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
            previous_labels = labels
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def revenue_index(company_years):
    """Compute one sector's yearly revenue index using OLS with company and year fixed effects."""
    years = sorted(set(company_years.closing_year))
    connected_years = {years[-1]}
    for _ in years:
        sirens = company_years.siren[company_years.closing_year.isin(connected_years)]
        connected_years = set(
            company_years.closing_year[company_years.siren.isin(sirens)]
        )
    design = np.column_stack(
        [company_years.closing_year == year for year in years[:-1]]
        + [company_years.siren == siren for siren in set(company_years.siren)]
    )
    effects = np.linalg.lstsq(
        design.astype(float), np.log(company_years.chiffre_d_affaires)
    )[0]
    indices = [*(100 * np.exp(effects[: len(years) - 1])), 100.0]
    return {
        year: index if year in connected_years else None
        for year, index in zip(years, indices)
    }


def area_under_roc(scores, labels):
    """Compute ROC AUC from pandas Series of scores and labels, counting ties as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
