"""Machine learning models trained on titles, links, posts and visits."""
