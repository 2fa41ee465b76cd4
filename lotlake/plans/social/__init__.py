"""Social media: post content and sentiment by car make."""
