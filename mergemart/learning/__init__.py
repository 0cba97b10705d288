"""Models that train on pull requests from before a cut-off and score the remaining ones."""
