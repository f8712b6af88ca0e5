"""How many leaves a search for neighbours visits."""

import numpy as np

from gridwell.llm.neighbours import Tree


def test_search_goes_on_until_leaves_hold_enough_rows():
    tree = Tree(np.array([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]), [[1, 2, 3], [], [], []], [-1, 0, 1, 2], 3.0)
    rows = np.array([2, 4, 50])
    assert tree.visit(np.array([1.0]), 1, rows, 2) == [0]
    assert tree.visit(np.array([1.0]), 1, rows, 6) == [0, 1]
    assert tree.visit(np.array([1.0]), 1, rows, 100) == [0, 1, 2]
