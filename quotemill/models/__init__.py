"""Models trained on stored ticker history."""
