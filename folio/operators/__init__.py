"""DataFrame operators: reviews, sampling, text, TF-IDF, reports, estimates."""
