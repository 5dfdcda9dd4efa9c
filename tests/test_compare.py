"""The comparison of results: rounding is no difference, a wrong value is."""

from compare import _unmatched


def test_rows_match_across_a_rounding_boundary():
    one, other = ("a", 1, 4.197598229e-177, 2.5), ("a", 1, 4.19759823e-177, 2.5)
    assert _unmatched([one, one], [other, other], 10) == ([], [])
    for wrong in [("a", 1, 4.1934e-177, 2.5), ("a", 2, 4.197598229e-177, 2.5), ("a", 1, 4.197598229e-177, None), ("a", 1, 4.197598229e-177, 2.5025)]:
        assert _unmatched([one], [wrong], 10) == ([one], [wrong])
    assert _unmatched([one, one], [other], 10) == ([one], [])
