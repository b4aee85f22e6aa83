"""Column expressions: digests, string predicates, similarity scores, string vectors and MinHash signatures."""
