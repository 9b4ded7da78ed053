import glob

from pyspark.sql import functions as F

from vigil.config import Settings
from vigil.plans import assessment, screening


def test_run_assessment_writes_and_skips_on_restart(spark, small_tables, work_dir):
    out = f"{work_dir}/assessment-run"
    cfg = Settings(rf_trees=10, forest_trees=20)
    first = assessment.run_assessment(spark, small_tables, out, cfg)
    assert [first[s] for s in ("flagged", "anomaly", "classifier", "risk")] == ["done"] * 4
    risk = spark.read.parquet(f"{out}/risk")
    assert risk.count() == spark.read.parquet(f"{out}/flagged").count()
    bad = risk.filter((F.col("rule_triggered") == 1) & (F.col("risk_score") < 0.3)).count()
    assert bad == 0
    again = assessment.run_assessment(spark, small_tables, out, cfg)
    assert [again[s] for s in ("flagged", "anomaly", "classifier", "risk")] == ["skipped"] * 4
    report = spark.read.text(f"{out}/evaluation_report").first()[0]
    assert '"integrated_score"' in report and "confusion_matrix" in report


def test_export_keeps_time_order(spark, small_tables, work_dir):
    path = f"{work_dir}/export-csv"
    screening.export_flagged_csv(spark, small_tables, path)
    screening.export_flagged_csv(spark, small_tables, path)
    lines = []
    for part in sorted(glob.glob(f"{path.removeprefix('file:')}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            rows = fh.read().splitlines()
            assert rows[0].startswith("seq,trans_num")
            lines += rows[1:]
    seqs = [int(line.split(",", 1)[0]) for line in lines]
    assert seqs == list(range(1, len(seqs) + 1))
