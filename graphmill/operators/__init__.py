"""DataFrame -> DataFrame building blocks: degrees, components, matrices, traversals."""
