"""Fixtures for the sample corpora, which share directories with the sample ledgers."""

import pytest


@pytest.fixture(scope="session")
def small_corpus(small_ledger) -> str:
    return small_ledger


@pytest.fixture(scope="session")
def medium_corpus(medium_ledger) -> str:
    return medium_ledger


@pytest.fixture(scope="session")
def large_corpus(large_ledger) -> str:
    return large_ledger
