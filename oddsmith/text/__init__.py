"""Text cleaning, keyword extraction and sentiment analysis for posts."""
