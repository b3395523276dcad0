"""Tests for the library. Rows built by the tests are synthetic, and invalid ones are intentional."""
