"""End-to-end batch jobs that chain the operators from landed responses to stored tables."""
