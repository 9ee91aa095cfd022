"""The citation forecast on held-out works, and without anything to learn from."""

from scholarlake.plans import forecast


def test_forecast_beats_no_change(spark, data_dir, tmp_path):
    works, lines = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("works", "work_lines"))
    found, report = forecast.train_forecast(works, lines, f"{tmp_path}/model")
    assert report.test_size > 100 and report.test_error <= 0.7 * report.no_change_error
    assert found.count() == works.where("id is not null").select("id").distinct().count()
    assert found.where("forecast is null or forecast < 0").isEmpty()
    again = forecast.forecast_counts(forecast.PipelineModel.load(f"{tmp_path}/model"), forecast.work_features(works))
    assert again.exceptAll(found).isEmpty()


def test_held_out_works_never_train(spark, tmp_path):
    """Only held-out works grow; a forecast of growth would mean that they were learned from."""
    works = spark.createDataFrame([(f"W{i}", i % 7, 2000 + i % 20, "2026-01-01") for i in range(400)],
                                  "id string, cited_by_count long, publication_year int, updated_date string")
    lines = spark.createDataFrame(
        [("p", i, f'{{"id":"W{i}","cited_by_count":{i % 7 + (900 if i % 10 == 0 else 0)}}}') for i in range(400)],
        "path string, line_no long, line string")
    found, report = forecast.train_forecast(works, lines, f"{tmp_path}/model")
    assert report.no_change_error == 900 and found.where("abs(forecast - old_count) > 1").isEmpty()


def test_no_updates_mean_no_change(spark, tmp_path):
    works = spark.createDataFrame([("W1", 3, None, None), ("W2", None, 2020, "x")],
                                  "id string, cited_by_count long, publication_year int, updated_date string")
    lines = spark.createDataFrame([("p", 1, "broken")], "path string, line_no long, line string")
    found, _ = forecast.train_forecast(works, lines, f"{tmp_path}/model")
    assert {tuple(r) for r in found.collect()} == {("W1", 3, 3.0), ("W2", 0, 0.0)}
