"""Laws the data-quality checks promise."""

from markbook.plans.quality import tutor_name_collisions
from markbook.sources.schemas import TABLE_SCHEMAS
from markbook.sources.tables import Tables


def _tutors(spark, rows):
    return Tables.from_frames(spark, tutors=spark.createDataFrame(rows, TABLE_SCHEMAS["tutors"]))


def test_name_collisions_ignore_case_and_outer_space(spark):
    # made-up tutor names, some entered twice with other case, spacing or accents
    rows = [(1, "Ana", "Núñez"), (2, "ana ", " NÚÑEZ"), (3, "Bo", "Li-Wu"), (4, "Bo", "li-wu\t"),
            (5, "Cy", None), (6, "Cy", None), (7, "Dee", "Ray"), (8, "Dee", "Rae")]
    base = {tuple(r[:3]) + (tuple(r[3]),)
            for r in tutor_name_collisions(_tutors(spark, rows)).collect()}
    assert base == {("ana", "núñez", 2, (1, 2)), ("bo", "li-wu", 2, (3, 4))}
    changed = [(i, f"  {f.upper()}" if f else f, f"{l.lower()} \n" if l else l)
               for i, f, l in rows]
    again = {tuple(r[:3]) + (tuple(r[3]),)
             for r in tutor_name_collisions(_tutors(spark, changed)).collect()}
    assert again == base
