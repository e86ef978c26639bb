import os

from pyspark.sql import functions as F

from motionframe.plans import recognition


def test_held_out_accuracy_on_landed_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    predictions = recognition.activity_recognition(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "sensor_lines.parquet"))
    test_ids = recognition.split_holdout(recognition.labelled_readings(lines))[1].select("line_id")
    assert predictions.select("line_id").exceptAll(test_ids).count() == 0
    assert predictions.count() == test_ids.count()
    assert set(r.predicted for r in predictions.select("predicted").distinct().collect()) <= set(recognition.ACTIVITY_LABELS)
    row = recognition.accuracy(predictions).first()
    assert row.accuracy >= 0.5


def test_training_never_sees_test_lines(spark):
    # Made-up readings: each activity sits at its own point of the axis space.
    centres = {label: (i * 10.0, -i * 5.0, i * 2.0) for i, label in enumerate(recognition.ACTIVITY_LABELS)}
    rows = []
    for n in range(600):
        label = recognition.ACTIVITY_LABELS[n % 6]
        x, y, z = centres[label]
        rows.append((n, label, x + (n % 7) * 0.1, y, z))
    rows.append((1000, "Walking", float("nan"), 0.0, 0.0))
    df = spark.createDataFrame(rows, "line_id long, activity string, xaxis double, yaxis double, zaxis double")
    clean = df.filter(~F.isnan("xaxis"))
    training, test = recognition.split_holdout(clean)
    assert training.join(test, "line_id").count() == 0
    model = recognition.train(training, trees=5, depth=5)
    acc = recognition.accuracy(recognition.predict(model, test)).first().accuracy
    assert acc == 1.0
