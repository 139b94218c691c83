"""Misprinted figures of specification sheets, made up for the test, and their correction."""

from specweave.operators.sheets import MEASURES, datasheets, misprints, read_figures


def test_misprints_are_corrected_and_reported(spark):
    rows = [
        (1, 7, "Orvane", "Lark", "Trial", "128.0 kg (282.2 pounds)", "650 ccm (39.67 cubic inches)"),
        (2, 7, "Orvane", "Lark ", "", "12.8 kg (282.2 pounds)", None),
        (3, 7, "Orvane", "Lark ", None, "282.2 kg (282.2 pounds)", "about 650 ccm"),
        (4, 8, "Tarn", "Heron", None, "99 kg", "99 KG"),
    ]
    schema = "sheet_id long, model_id long, make string, model string, type string, dry_weight string, displacement string"
    sheets = spark.createDataFrame(rows, schema)
    sheets = sheets.selectExpr("*", *[f"CAST(NULL AS string) AS {m}" for m in MEASURES if m not in sheets.columns])
    figures = read_figures(sheets)
    found = sorted((r.sheet_id, r.measurement, r.printed, round(r.corrected, 1)) for r in misprints(figures).collect())
    assert found == [(2, "dry_weight", 12.8, 128.0), (3, "dry_weight", 282.2, 128.0)]
    lark, heron = datasheets(figures).orderBy("model_id").collect()
    assert (lark.sheets, lark.misprints, lark.make, lark.model, lark.type) == (3, 2, "Orvane", "Lark ", "Trial")
    assert round(lark.dry_weight_kg, 1) == 128.0 and lark.displacement_ccm == 650.0 and lark.power_hp is None
    assert (heron.sheets, heron.misprints, heron.type, heron.dry_weight_kg, heron.displacement_ccm) == (1, 0, None, 99.0, None)
