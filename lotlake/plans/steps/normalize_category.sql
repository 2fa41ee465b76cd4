SELECT action AS raw_action, lower(trim(action, ' ')) AS action FROM social_posts
