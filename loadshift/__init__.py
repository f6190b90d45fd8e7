"""Find the hours at which flexible electricity use is cheapest and lowest in carbon."""

__version__ = "0.1.0"
