import pytest

from scholarlake.plans import authors as A
from scholarlake.plans import institutions as I


def test_spelling_variants_of_a_name_meet(spark):
    # Names made up for the test.
    names = [("1", "Kara Ober"), ("2", "K. OBER"), ("3", "Óber,  K."), ("4", "Plato"), ("5", "plató"),
             ("6", "Li Wu"), ("7", None), ("8", " "), ("9", ","), ("1", "Kara Ober")]
    authors = spark.createDataFrame(names, "id string, display_name string")
    got = sorted(tuple(r) for r in A.author_alias_groups(authors).collect())
    assert got == [("1", "k ober", 3), ("2", "k ober", 3), ("3", "k ober", 3),
                   ("4", "plato", 2), ("5", "plato", 2)]
