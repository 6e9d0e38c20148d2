"""Test suite for the library. All customers, orders and corrupt files in the test data are synthetic."""
