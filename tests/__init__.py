"""Tests for the library. All messages built by the tests are synthetic."""
