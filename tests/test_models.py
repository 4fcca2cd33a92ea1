"""Model tests: held-out accuracy on the landed exports and brute-force checks on edge-case rows."""

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.models import charges, churn, forecast, hazard, rule_weights, tuning
from holdfast.models.clusters import CLUSTER_FEATURES, Clustering
from holdfast.models.explanations import explain
from holdfast.models.tree_segments import tree_segments
from holdfast.operators.cleaning import clean_records
from holdfast.plans import history, models
from holdfast.plans.inputs import load_scored_customers
from holdfast.sources.tables import subscriber_records
from tests.builders import record, make_records_df
from tests.compare import collect_by_customer


@pytest.fixture(scope="module")
def customers(spark, medium_tables):
    return load_scored_customers(spark, medium_tables)


@pytest.fixture(scope="module")
def odd_customers(spark, odd_tables):
    return load_scored_customers(spark, odd_tables)


@pytest.fixture(scope="module")
def loyal_customers(spark):
    """Return three synthetic non-churned customers, two of which have identical features."""
    records = [
        record("A"),
        record(None),
        record("C", monthly_charges=90, num_products=None),
    ]
    return clean_records(make_records_df(spark, records)).features


def compute_auc(scores, labels):
    num_positives = int(labels.sum())
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def build_risk_factors(pdf):
    factors = {
        "intercept": 1,
        "month_to_month": pdf.contract_type == "Month-to-Month",
        "two_year": pdf.contract_type == "Two Year",
        "short_tenure": pdf.tenure_months < 12,
        "high_charges": pdf.monthly_charges > 75,
        "inactive": pdf.last_activity_days > 30,
        "few_products": pdf.num_products <= 1,
        "no_support": pdf.tech_support == "No",
    }
    return pd.DataFrame(factors).astype(float)


def test_out_of_fold_probabilities_are_calibrated_and_outperform_rules(
    spark, medium_tables
):
    result = models.churn_model_scores(spark, medium_tables).toPandas()
    assert result.customer_id.is_unique and result.churn_probability.between(0, 1).all()
    assert result.fold.value_counts(normalize=True).between(0.15, 0.25).all()
    assert result.churn_probability.mean() == pytest.approx(
        result.churn_flag.mean(), abs=0.02
    )
    rules_auc = compute_auc(result.churn_risk_score, result.churn_flag)
    assert compute_auc(result.churn_probability, result.churn_flag) >= rules_auc + 0.02


def test_out_of_fold_probabilities_have_no_label_leakage(odd_customers):
    def predict_first_fold(features_df):
        predictions_df = churn.out_of_fold_probabilities(features_df).where("fold = 0")
        return collect_by_customer(predictions_df, "churn_probability")

    baseline = predict_first_fold(odd_customers)
    altered_label = F.when(F.col("customer_id").isin(*baseline), 1).otherwise(
        F.col("churn_flag")
    )
    assert predict_first_fold(
        odd_customers.withColumn("churn_flag", altered_label)
    ) == pytest.approx(baseline)


def test_tuning_saves_best_model_for_scoring(spark, medium_tables, customers, tmp_path):
    leaderboard = models.churn_model_tuning(
        spark, medium_tables, output_dir=str(tmp_path)
    ).toPandas()
    assert (
        leaderboard.model_kind.nunique() == 3
        and leaderboard.mean_auc.is_monotonic_decreasing
    )
    (best,) = leaderboard[leaderboard.is_kept].itertuples()
    assert best.model_rank == 1 and best.gain_over_rules > 0.02

    predictions = (
        churn.ChurnModel.load(spark, f"{tmp_path}/model").predict(customers).toPandas()
    )
    assert compute_auc(
        predictions.churn_probability, predictions.churn_flag
    ) == pytest.approx(best.mean_auc, abs=0.05)
    rules_auc = compute_auc(predictions.churn_risk_score, predictions.churn_flag)
    assert rules_auc == pytest.approx(best.mean_auc - best.gain_over_rules, abs=0.005)


def test_large_training_sets_are_fitted_sequentially_on_same_folds(spark, monkeypatch):
    def fit(train_df):
        thread_ids.add(threading.get_ident())
        return sorted(row.id for row in train_df.collect())

    examples_df = spark.range(6).selectExpr("id", "id % 3 AS fold")
    thread_ids = set()
    concurrent_results = tuning._fit_candidates(examples_df, [fit, fit])
    thread_ids.clear()
    monkeypatch.setattr(tuning, "SIDE_BY_SIDE_EXAMPLES", 5)
    assert tuning._fit_candidates(examples_df, [fit, fit]) == concurrent_results
    assert concurrent_results == [[[1, 2, 4, 5], [0, 2, 3, 5], [0, 1, 3, 4]]] * 2
    assert thread_ids == {threading.get_ident()}


def test_feature_contributions_reconstruct_predicted_probability(odd_customers):
    model = churn.ChurnModel.train(
        odd_customers, churn.fit_predictor_encoding(odd_customers)
    )
    predicted = collect_by_customer(
        model.predict(odd_customers).fillna("no id"), "churn_probability"
    )
    explanations = (
        explain(model, odd_customers).fillna("no id", ["customer_id"]).toPandas()
    )
    assert set(explanations.customer_id) == set(predicted)
    assert np.allclose(explanations.groupby("attribute").contribution.mean(), 0)
    assert (
        (explanations.contribution > 0) == (explanations.direction == "raises")
    ).all()
    for key, customer_rows in explanations.sort_values("influence_rank").groupby(
        "customer_id"
    ):
        log_odds = (
            customer_rows.baseline_log_odds.iloc[0] + customer_rows.contribution.sum()
        )
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(predicted[key])
        assert sorted(customer_rows.attribute) == sorted(churn.PREDICTORS)
        assert customer_rows.contribution.abs().is_monotonic_decreasing


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    held_out_df = spark.range(10).selectExpr(
        "0 AS fold", "DOUBLE(id > 6) AS label", "id * 1e-9 AS p"
    )
    assert tuning.cross_validated_auc(held_out_df, ["p"])["p"].mean == 1


def test_saved_tree_model_overwrites_previous_model_and_is_explained(
    spark, odd_tables, odd_customers, tmp_path
):
    encoding = churn.fit_predictor_encoding(odd_customers)
    examples_df = encoding.examples(
        odd_customers, "0.1 + 0.5 * INT(contract_type = 'Two Year')"
    )
    for candidate in tuning.default_candidates()[1:3]:
        model = churn.fit_with_prior(candidate.estimator, encoding, examples_df)
        churn.ChurnModel(encoding, model).save(spark, str(tmp_path))
    tree_model = churn.ChurnModel(encoding, model)
    predicted = collect_by_customer(
        tree_model.predict(odd_customers).fillna("no id"), "churn_probability"
    )

    explanations_df = models.churn_model_explanations(
        spark, odd_tables, model_path=str(tmp_path)
    )
    for key, customer_rows in (
        explanations_df.fillna("no id", ["customer_id"])
        .toPandas()
        .groupby("customer_id")
    ):
        log_odds = (
            customer_rows.baseline_log_odds.iloc[0] + customer_rows.contribution.sum()
        )
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(predicted.pop(key))
        if log_odds > 0:
            assert (
                customer_rows.attribute[customer_rows.influence_rank == 1].item()
                == "contract_type"
            )
    assert not predicted


def test_learned_high_risk_detail_uses_latest_saved_model(
    spark, small_tables, medium_tables, customers, tmp_path
):
    for tables in (small_tables, medium_tables):
        detail_df = models.learned_high_risk_detail(
            spark, tables, output_dir=str(tmp_path)
        )
    detail_pdf = detail_df.toPandas()
    assert (
        len(detail_pdf) >= 0.02 * customers.count()
        and detail_pdf.churn_flag.mean() >= 0.5
    )
    assert detail_pdf.churn_risk_score.is_monotonic_decreasing
    rescored_df = churn.ChurnModel.load(spark, f"{tmp_path}/model").rescore(customers)
    expected = collect_by_customer(
        rescored_df.where("churn_risk_score >= 50"), "churn_risk_score"
    )
    assert collect_by_customer(detail_df, "churn_risk_score") == expected


def test_forecast_predicts_churn_in_latest_export(spark, medium_tables):
    result = models.next_batch_churn_forecast(spark, medium_tables).toPandas()
    assert compute_auc(result.churn_probability, result.churned_next) >= 0.65
    assert 0.6 <= result.churn_probability.mean() / result.churned_next.mean() <= 1.6


def test_forecast_has_no_leakage_from_latest_export(spark, odd_tables):
    records_df = subscriber_records(spark, odd_tables)
    altered_df = records_df.withColumns(
        {
            field: F.expr(f"IF(batch_id > 6, '1', {field})")
            for field in ("churn_flag", *churn.PREDICTORS)
        }
    )
    baseline_forecast, altered_forecast = map(
        forecast.forecast_latest_export, (records_df, altered_df)
    )
    probabilities = collect_by_customer(baseline_forecast, "churn_probability")
    assert collect_by_customer(altered_forecast, "churn_probability") == pytest.approx(
        probabilities
    )

    snapshots_df = history.customer_snapshots(spark, odd_tables)
    before, after = (
        collect_by_customer(snapshots_df.where(f"batch_id {op} 6"), "churn_flag")
        for op in "=>"
    )
    expected = {key: after[key] for key, flag in before.items() if flag == 0}
    assert collect_by_customer(baseline_forecast, "churned_next") == expected


def test_refitted_weights_converge_to_zero_gradient(spark, odd_tables, odd_customers):
    fitted = models.refit_risk_weights(spark, odd_tables).toPandas().set_index("term")
    customers_pdf = odd_customers.toPandas()
    design = build_risk_factors(customers_pdf)[fitted.index]
    weights = fitted.coefficient
    residuals = 1 / (1 + np.exp(-design @ weights)) - customers_pdf.churn_flag
    assert np.allclose(
        design.T @ residuals + weights * (fitted.index != "intercept"), 0, atol=1e-8
    )
    assert np.allclose(fitted.odds_ratio, np.exp(weights))
    assert fitted.fitted_points.abs().sum() == pytest.approx(100)


@pytest.mark.usefixtures("as_if_huge")
def test_hazard_ratios_converge_to_zero_gradient(spark, odd_tables, odd_customers):
    fitted = models.churn_hazard_model(spark, odd_tables).toPandas().set_index("term")
    customers_pdf = odd_customers.where("tenure_months > 0").toPandas()
    design = build_risk_factors(customers_pdf)[fitted.index]
    weights = np.log(fitted.hazard_ratio)
    gradient = -weights
    for churned_index in customers_pdf.index[customers_pdf.churn_flag == 1]:
        at_risk = design[
            customers_pdf.tenure_months >= customers_pdf.tenure_months[churned_index]
        ]
        risks = np.exp(at_risk @ weights)
        gradient += design.loc[churned_index] - risks @ at_risk / risks.sum()
    assert np.allclose(gradient, 0, atol=1e-8)
    assert fitted.exposed_customers.tolist() == design.sum().tolist()


def test_expected_months_match_iterative_projection(spark, odd_tables):
    snapshots = history.customer_snapshots(spark, odd_tables).toPandas()
    state_labels = (
        snapshots.contract_type + "/" + snapshots.churn_risk_score.astype(str)
    )
    snapshots["state"] = state_labels.where(snapshots.churn_flag == 0)
    states = snapshots.pivot(index="customer_id", columns="batch_id", values="state")
    from_states = states.values[:, :-1]
    to_states = states.values[:, 1:]
    transitions = pd.DataFrame({"now": from_states.ravel(), "then": to_states.ravel()})
    months = pd.Series(1.0, index=snapshots.state.dropna().unique())
    for _ in range(2000):
        future_months = transitions.then.map(months).groupby(transitions.now).sum() / (
            transitions.now.value_counts() + 1
        )
        months, previous_months = (
            1 + 0.99 * future_months.reindex(months.index, fill_value=0),
            months,
        )
        if np.allclose(months, previous_months, rtol=1e-12, atol=0):
            break
    expected = states.iloc[:, -1].dropna().map(months).to_dict()
    actual = collect_by_customer(
        history.expected_lifetime_value(spark, odd_tables), "expected_months"
    )
    assert actual == pytest.approx(expected)


def test_tree_segments_outperform_rules(spark, medium_tables, customers):
    result = models.churn_tree_segments(spark, medium_tables).toPandas()
    segment_sizes = result.segment_id.value_counts()
    assert len(segment_sizes) <= 16 and segment_sizes.min() >= len(result) // 100
    rule_scores = customers.select("churn_risk_score", "churn_flag").toPandas()
    rules_auc = compute_auc(rule_scores.churn_risk_score, rule_scores.churn_flag)
    assert compute_auc(result.segment_churn_rate, result.churn_flag) >= rules_auc + 0.02


def test_segment_rule_selects_exactly_its_members(odd_customers):
    result = tree_segments(odd_customers).toPandas()
    segments = result.groupby("segment_rule")
    rule_matches = odd_customers.selectExpr("customer_id", *segments.groups).collect()
    assert len(segments) > 1 and len(result) == len(rule_matches)
    for column_index, (rule, members) in enumerate(segments, start=1):
        assert rule.count(" AND ") <= 3
        assert {row[0] for row in rule_matches if row[column_index]} == set(
            members.customer_id
        )
        assert np.allclose(members.segment_churn_rate, members.churn_flag.mean())


@pytest.mark.parametrize(
    "fixtures", [("odd_tables", "odd_customers"), ("medium_tables", "customers")]
)
def test_clustering_converges_with_inertia_close_to_reference_kmeans(
    spark, request, tmp_path, fixtures
):
    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_reference_inertia(seed):
        centroids = np.random.default_rng(seed).permutation(points)[:8]
        for _ in range(30):
            centroids = (
                pd.DataFrame(points)
                .groupby(compute_squared_distances(centroids).argmin(axis=1))
                .mean()
                .values
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    tables, features_df = map(request.getfixturevalue, fixtures)
    clusters_df = models.customer_clusters(spark, tables, output_dir=str(tmp_path))
    customers_pdf = features_df.toPandas().merge(
        clusters_df.toPandas(), on="customer_id"
    )
    values = customers_pdf[list(CLUSTER_FEATURES)].to_numpy(float)
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    assert sorted(customers_pdf.cluster_id.unique()) == list(range(8))
    sq_distances = compute_squared_distances(
        pd.DataFrame(points).groupby(customers_pdf.cluster_id).mean().values
    )
    assigned_sq_distances = sq_distances[customers_pdf.index, customers_pdf.cluster_id]
    assert np.allclose(
        customers_pdf.distance, np.sqrt(assigned_sq_distances), atol=0.01
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 1.2 * min(
        map(compute_reference_inertia, range(10))
    )
    reloaded_df = Clustering.load(spark, f"{tmp_path}/clustering").assign(features_df)
    assert collect_by_customer(reloaded_df, "cluster_id") == collect_by_customer(
        clusters_df, "cluster_id"
    )


def test_charge_imputation_outperforms_median_baseline(spark, medium_tables):
    result = models.learned_charge_imputation(spark, medium_tables).toPandas()
    observed = result.observed_charges
    predicted = result.predicted_charges
    assert np.isfinite(predicted).all() and observed.isna().any()
    assert result.filled_charges.equals(observed.fillna(predicted))
    assert (predicted - observed).abs().mean() <= 0.4 * (
        observed.median() - observed
    ).abs().mean()


def test_charge_imputation_has_no_target_leakage(spark):
    def predict_charges(own_charge):
        other_records = [
            record(f"C{n}", monthly_charges=20 + n % 5 * 20) for n in range(60)
        ]
        records_df = make_records_df(
            spark, [record("own", monthly_charges=own_charge), *other_records]
        )
        return collect_by_customer(
            charges.impute_charges(clean_records(records_df)), "predicted_charges"
        )

    with_low_charge = predict_charges(20)
    with_high_charge = predict_charges(100)
    assert with_low_charge["own"] == pytest.approx(
        with_high_charge["own"]
    ) and with_low_charge != pytest.approx(with_high_charge)


def test_models_handle_input_with_no_churned_customers(loyal_customers):
    model = churn.ChurnModel.train(
        loyal_customers, churn.fit_predictor_encoding(loyal_customers)
    )
    assert (
        max(
            collect_by_customer(
                model.predict(loyal_customers), "churn_probability"
            ).values()
        )
        < 0.1
    )
    weights = rule_weights.refit_rule_weights(loyal_customers).collect()
    assert {row[1:] for row in weights} == {(None, None, None)}
    ratios = hazard.fit_hazard_ratios(
        loyal_customers, hazard.hazard_factors()
    ).collect()
    assert {row.hazard_ratio for row in ratios} == {1.0}
    assert set(
        collect_by_customer(tree_segments(loyal_customers), "segment_rule").values()
    ) == {"TRUE"}


def test_identical_customers_are_assigned_to_same_cluster(loyal_customers):
    assignments = collect_by_customer(
        Clustering.fit(loyal_customers).assign(loyal_customers), "cluster_id"
    )
    assert assignments["A"] == assignments[None] != assignments["C"]
