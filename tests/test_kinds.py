import pytest

from joinery import kinds


def test_spelling_tables_have_the_expected_size():
    assert len(kinds.all_how_spellings()) == 18
    assert len(kinds.all_sql_keywords()) == 12
    assert {k for _, k in kinds.all_how_spellings()} == set(kinds.KINDS)


@pytest.mark.parametrize("how,kind", [("INNER", "inner"), ("Left_Outer", "left"), ("outer", "full"),
                                      ("anti", "left_anti"), ("semi", "left_semi"), ("cross", "cross")])
def test_how_spellings_normalise(how, kind):
    assert kinds.kind_of_how(how) == kind


@pytest.mark.parametrize("kw,kind", [("left  outer", "left"), ("ANTI", "left_anti"), ("full outer", "full")])
def test_sql_keywords_normalise(kw, kind):
    assert kinds.kind_of_keywords(kw) == kind


@pytest.mark.parametrize("bad", ["lefty", "", "natural", None])
def test_unknown_spellings_are_rejected(bad):
    with pytest.raises(ValueError):
        kinds.kind_of_how(bad)
