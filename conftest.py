"""Register the shared fixtures for every test in the repository."""

pytest_plugins = ["tests.support.fixtures", "tests.support.compare"]
