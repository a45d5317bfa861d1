import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["usual", "split"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with the default limits, then with broadcasts disabled and every hot key split."""
    if request.param == "split":
        request.getfixturevalue("tight_limits")
