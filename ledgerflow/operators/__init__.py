"""DataFrame -> DataFrame operators over transaction tables."""
