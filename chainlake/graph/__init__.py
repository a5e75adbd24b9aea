"""Graph analysis of cosigning, creation and payment relationships between accounts."""
