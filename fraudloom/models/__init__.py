"""Statistical and machine learning jobs that complement the five fixed fraud rules."""
