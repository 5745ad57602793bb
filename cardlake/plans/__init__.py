"""The warehouse load, the analyses and the feed reports, composed from the operators."""
