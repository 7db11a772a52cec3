import random

import pytest


@pytest.fixture()
def prose():
    """A function that makes up ``n`` words of prose for a seed."""
    def words(n, seed=0, vocabulary=3000):
        rng = random.Random(seed)
        pick = random.Random(7)
        known = ["".join(pick.choice("aeioubcdlmnprst") for _ in range(pick.randint(2, 9))) for _ in range(vocabulary)]
        return " ".join(rng.choice(known) for _ in range(n))
    return words
