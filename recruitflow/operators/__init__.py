"""DataFrame-to-DataFrame operators: pure plans that serve batch and streams alike."""
