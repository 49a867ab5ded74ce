"""Test model quality on held-out data and output row coverage on every dataset."""

import hashlib
import random
import re
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenantry.definitions import load_sql
from tenantry.models import accounts, companies, locations, mistakes, queries
from tenantry.session import temporary_settings
from tenantry.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows
from tests.plan_checks import get_physical_plan
from tests.warehouses import make_payload, make_table_df, parse_object, read_rows


@pytest.fixture
def large(samples):
    return f"{samples}/sf0.1"


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def iter_payloads_with_id(source):
    for row in read_rows(source, "company_payloads"):
        document = parse_object(row["payload"])
        if document and isinstance(document.get("id"), str):
            yield row["domain"], document, hashlib.md5(
                document["id"].encode()
            ).hexdigest()[0] in "0123"


def test_churn_scores_cover_accounts_in_second_to_last_month(spark, source):
    scores = queries.account_churn_scores(spark, source)
    assert_matches_sql(scores.drop("score"), load_sql("latest_churn_outcomes"), source)
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_churn_scores_predict_held_out_month(spark, large):
    scores = queries.account_churn_scores(spark, large).toPandas()
    assert area_under_curve(scores.score, scores.churned) >= 0.65
    assert scores.score.mean() == pytest.approx(scores.churned.mean(), rel=0.3)


def test_held_out_month_does_not_leak_into_churn_scores(spark, samples, tmp_path):
    occupancy = Warehouse(spark, f"{samples}/sf0.01").occupancy
    high_churn_df = occupancy.where(
        (col("month") < date(2019, 7, 1)) | (col("desk_occ") > 4)
    )
    baseline_scores, high_churn_scores = (
        accounts.score_account_churn(df, str(tmp_path / name))
        .select("account_uuid", "score")
        .collect()
        for name, df in (("all", occupancy), ("fewer", high_churn_df.repartition(5)))
    )
    assert sorted(baseline_scores) == sorted(high_churn_scores)


def test_segments_cover_current_accounts(spark, source):
    segments = queries.account_segments(spark, source)
    assert_matches_sql(segments.drop("segment"), load_sql("current_accounts"), source)
    profiles = {row[1:] for row in segments.collect()}
    assert len(profiles) == len({profile[:-1] for profile in profiles})
    assert {profile[-1] for profile in profiles} <= set(range(5))


def test_segments_explain_most_of_the_variance(spark, large):
    segments = queries.account_segments(spark, large).toPandas()
    features = segments[["active_months"]].assign(
        desks=np.log(segments.desks), locations=np.log1p(segments.locations)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert set(segments.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.5 * (features**2).sum().sum()


def test_forecasts_cover_locations_open_at_forecast_origin(spark, source):
    forecasts = queries.location_occupancy_forecast(spark, source)
    assert_matches_sql(
        forecasts.drop("forecast_desks"), load_sql("held_out_occupancy"), source
    )
    assert all(0 <= row.forecast_desks < float("inf") for row in forecasts.collect())


def test_forecasts_beat_last_value_baseline(spark, large):
    pdf = queries.location_occupancy_forecast(spark, large).toPandas()
    assert (pdf.forecast_desks - pdf.actual_desks).abs().sum() < (
        pdf.last_desks - pdf.actual_desks
    ).abs().sum()


def test_months_after_origin_do_not_leak_into_forecasts(spark, samples):
    occupancy = Warehouse(spark, f"{samples}/sf0.01").occupancy
    backtest = locations.forecast_location_occupancy(occupancy)
    live = locations.forecast_location_occupancy(
        occupancy.where(col("month") < date(2019, 5, 1)), held_out_months=0
    )
    assert_rows(live.drop("actual_desks"), backtest.drop("actual_desks").collect())


def test_employee_estimates_cover_all_valid_profiles(spark, source):
    expected = []
    for domain, document, held_out in iter_payloads_with_id(source):
        if (
            isinstance(document.get("metrics"), dict)
            and "employees" in document["metrics"]
        ):
            employees = document["metrics"]["employees"]
            expected.append(
                (
                    domain,
                    employees if type(employees) is int and employees > 0 else None,
                    held_out,
                )
            )
    rows = queries.employee_count_estimates(spark, source).collect()
    assert_rows([row[:3] for row in rows], expected)
    assert all(
        1 <= row.estimate < float("inf")
        and row.likely_enterprise == (row.estimate >= 500)
        for row in rows
    )


def test_employee_estimates_beat_constant_baseline_on_held_out_companies(spark, large):
    labeled = queries.employee_count_estimates(spark, large).toPandas().dropna()
    log_actual = np.log(labeled.employees)
    errors = np.log(labeled.estimate) - log_actual
    baseline_errors = log_actual[~labeled.held_out].mean() - log_actual
    assert np.linalg.norm(errors[labeled.held_out]) <= 0.7 * np.linalg.norm(
        baseline_errors[labeled.held_out]
    )


def test_every_company_with_id_gets_sector_from_training_labels(spark, source):
    expected = [
        (domain, (doc.get("category") or {}).get("sector"), held_out)
        for domain, doc, held_out in iter_payloads_with_id(source)
    ]
    rows = queries.sector_predictions(spark, source).collect()
    assert_rows([row[:3] for row in rows], expected)
    assert {row.predicted_sector for row in rows} <= {
        sector for _, sector, held_out in expected if not held_out
    } - {None}


def test_sector_accuracy_on_held_out_companies_meets_threshold(spark, large):
    pdf = (
        queries.sector_predictions(spark, large)
        .where("held_out AND sector IS NOT NULL")
        .toPandas()
    )
    assert (pdf.sector == pdf.predicted_sector).mean() >= 0.6


@pytest.mark.parametrize("sector", ["Retail", None])
def test_models_train_on_single_company_without_text(spark, sector):
    payloads = make_table_df(
        spark,
        "company_payloads",
        [("d", make_payload("b", 40, category={"sector": sector}))],
    )
    assert_rows(companies.predict_sectors(payloads), [("d", sector, False, sector)])
    assert companies.estimate_employee_counts(
        payloads
    ).first().estimate == pytest.approx(40, rel=0.01)


def test_rare_words_are_not_dropped_from_large_vocabulary(spark):
    common = " ".join(f"w{i}" for i in range(70_000))
    texts = [
        *[("Mining", common)] * 2,
        ("Retail", common),
        ("Retail", f"{common} bazaar"),
        (None, "bazaar"),
    ]
    payloads = [
        (str(i), make_payload("b", description=text, category={"sector": sector}))
        for i, (sector, text) in enumerate(texts)
    ]
    predictions = companies.predict_sectors(
        make_table_df(spark, "company_payloads", payloads)
    )
    assert predictions.where("sector IS NULL").first().predicted_sector == "Retail"


def make_description_payloads(spark, texts):
    payloads = [
        (str(i), make_payload("b", description=text, category={"sector": sector}))
        for i, (sector, text) in enumerate(texts)
    ]
    return make_table_df(spark, "company_payloads", payloads)


def test_only_common_word_weights_are_broadcast(spark, output):
    texts = [("Mining", f"{'ore ' * 1000} pit{i}") for i in range(100)] + [
        ("Retail", "shop " * 1000)
    ] * 100
    make_description_payloads(spark, texts).write.parquet(output)
    predictions = companies.predict_sectors(spark.read.parquet(output))
    plan = get_physical_plan(predictions)
    assert set(re.findall(r"BroadcastHashJoin \[word.*(Build\w+)", plan)) == {
        "BuildRight"
    }
    assert "SortMergeJoin [word" in plan
    assert_rows(
        predictions.select("sector", "predicted_sector"),
        [(sector, sector) for sector, _ in texts],
    )


@pytest.mark.parametrize("common_weights", [0, 100, 100_000])
def test_sector_predictions_match_naive_bayes_for_any_broadcast_limit(
    spark, monkeypatch, common_weights
):
    monkeypatch.setattr(companies, "_COMMON_WEIGHTS", common_weights)
    rng = random.Random(1)
    sectors = ["Health", "Mining", "Retail"]
    texts = [
        (
            rng.choice([*sectors, None]),
            [f"w{int(300 ** rng.random())}" for _ in range(6)],
        )
        for _ in range(80)
    ]
    texts += [(None, ["unheard"]), (None, [])]
    class_counts = Counter(sector for sector, _ in texts if sector)
    word_counts = {
        label: Counter(
            word for sector, words in texts if sector == label for word in words
        )
        for label in sectors
    }
    vocab_size = len(set().union(*word_counts.values()))

    def predict_sector(words):
        def score(label):
            return class_counts[label] * np.prod(
                [
                    (word_counts[label][word] + 1)
                    / (word_counts[label].total() + vocab_size)
                    for word in words
                ]
            )

        candidates = [
            label for label in sectors if word_counts[label].keys() & set(words)
        ]
        return max(candidates, key=score, default=max(sectors, key=class_counts.get))

    predictions = companies.predict_sectors(
        make_description_payloads(
            spark, [(label, " ".join(words)) for label, words in texts]
        )
    )
    expected = [(str(i), predict_sector(words)) for i, (_, words) in enumerate(texts)]
    assert_rows(predictions.select("domain", "predicted_sector"), expected)


def test_employee_estimates_fit_very_large_training_values(spark):
    payloads = make_table_df(
        spark, "company_payloads", [("d", make_payload("b", 50_000_000))]
    )
    assert companies.estimate_employee_counts(
        payloads
    ).first().estimate == pytest.approx(5e7, rel=0.01)


def test_mistake_scores_do_not_depend_on_partition_count(spark, samples):
    def collect_scores(num_partitions):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            return queries.override_mistake_scores(spark, f"{samples}/sf0.01").collect()

    assert collect_scores("4") == collect_scores("2000")


def test_rows_marked_wrong_by_reviewers_rank_high(spark, large):
    reviews = sorted(
        read_rows(large, "override_reviews"), key=lambda review: review["review_id"]
    )
    verdicts = {
        review["row_no"]: review["verdict"]
        for review in reviews
        if review["verdict"] in ("right", "wrong")
    }
    scores = queries.override_mistake_scores(spark, large).toPandas()
    scores = scores[scores.row_no.isin(verdicts)]
    assert (
        area_under_curve(scores.mistake_score, scores.row_no.map(verdicts) == "wrong")
        >= 0.7
    )


def test_injected_mistakes_rank_high(spark, large):
    rng, sheet = random.Random(1), read_rows(large, "override_sheet")
    injected_domains = {
        row["row_no"]: rng.choice(sheet)["parent_domain"]
        for row in rng.sample(sheet, 200)
    }
    sheet = [
        {
            **row,
            "parent_domain": injected_domains.get(row["row_no"], row["parent_domain"]),
        }
        for row in sheet
    ]
    warehouse = Warehouse(spark, large)
    scores = mistakes.override_mistake_scores(
        make_table_df(spark, "override_sheet", sheet),
        warehouse.payloads,
        warehouse.accounts,
        warehouse.occupied,
    ).toPandas()
    assert (
        area_under_curve(scores.mistake_score, scores.row_no.isin(injected_domains))
        >= 0.8
    )


def test_supervised_mistake_scores_predict_verdicts_for_held_out_accounts(spark, large):
    scores = (
        queries.checked_mistake_scores(spark, large)
        .where("held_out AND found_wrong IS NOT NULL")
        .toPandas()
    )
    assert area_under_curve(scores.mistake_score, scores.found_wrong) >= 0.7
    assert scores.mistake_score.mean() == pytest.approx(
        scores.found_wrong.mean(), rel=0.3
    )


@pytest.mark.parametrize(
    "query", [queries.override_mistake_scores, queries.checked_mistake_scores]
)
def test_every_valid_sheet_row_gets_one_mistake_score(spark, source, query):
    scores = query(spark, source)
    assert_matches_sql(
        scores.select("row_no", "company_id", "employees"),
        load_sql("valid_sheet_rows"),
        source,
    )
    ranked_scores = [row.mistake_score for row in scores.collect()]
    assert ranked_scores == sorted(ranked_scores, reverse=True) and all(
        0 <= score <= 1 for score in ranked_scores
    )
