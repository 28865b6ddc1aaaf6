-- Category uploads whose object key ends exactly in '.json'.
SELECT upload_id, object_key FROM category_docs WHERE suffix(object_key, '.json')
