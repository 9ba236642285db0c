SELECT load_id, entity_pos, lang,
       max(chosen) FILTER (field = 'url') AS url,
       max(chosen) FILTER (field = 'header_text') AS header_text,
       max(chosen) FILTER (field = 'description_text') AS description_text,
       max(coalesce(chosen,
                    [coalesce(x.text, '') FOR x IN texts IF coalesce(x.language, '') = ''][-1]))
           FILTER (field = 'header_text') AS header_or_untagged
FROM {chosen_texts} GROUP BY 1, 2, 3
