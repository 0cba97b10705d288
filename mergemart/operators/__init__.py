"""Generic DataFrame operators that are independent of the pull request domain and robust to key skew."""
