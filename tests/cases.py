"""Small tables with results worked out by hand. All rows are made up."""

import datetime as dt

from admarts import schemas


def table(spark, schema, names, *rows):
    """Rows of the named columns, the schema's other columns NULL; ISO strings become dates."""
    kinds = {f.name: f.dataType.typeName() for f in schema.fields}
    names = names.split()

    def value(name, x):
        if x is None:
            return None
        if kinds[name] == "date":
            return dt.date.fromisoformat(x)
        if kinds[name] == "decimal":
            from decimal import Decimal
            return Decimal(x)
        return x

    full = [tuple(value(f.name, dict(zip(names, row)).get(f.name)) for f in schema.fields) for row in rows]
    return spark.createDataFrame(full, schema)


def devices(spark):
    return table(spark, schemas.MODEL_MAPPING, "eid2 model surface_group",
                 ("ex", "Model X", "Devices"), ("ex2", "Model X02", "Devices"), ("ey", "Model Y", "TV"))


def formats(spark):
    return table(spark, schemas.ADV_FORMAT_MAPPING, "pad_id block_id adv_format1 block_inventar bp_format adv_format_com",
                 (1, 1, "Banner", "Display", "BP-Display", "BAN"), (2, 1, "Rewarded Video", "Video", "BP-Video", "VID"))


def measures(spark):
    return table(spark, schemas.COMPLETE_VIEWS, "flight_id month_ measure",
                 (20, "2024-01-01", schemas.VIEW_MEASURE), (20, "2024-02-01", schemas.VIEW_MEASURE))


def payments(spark, *rows):
    return table(spark, schemas.PAYMENT, "period1 month_end end_date id_im number1 gross_revenue amount",
                 *(("2024-01-01", "2024-01-31", "2024-01-31", *row) for row in rows))


def same(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all((a is None) == (b is None) and (a == b or abs(float(a) - float(b)) < 1e-6) for a, b in zip(g, w)), (g, w)
