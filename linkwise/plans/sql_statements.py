"""DuckDB SQL stating what several jobs return, over the input tables as views.

Each statement reads the tables ``reviews``, ``products`` (and ``lexicon``)
and computes the job's result with the default parameters; tests run them
with other thresholds through :func:`render`.
"""

from __future__ import annotations

DEFAULTS = {"min_user": 60, "min_product": 1200}

CLEAN_REVIEWS = """
with r as (select user_id, parent_asin as product_id, case when isnan(rating) then null else rating end as rating,
                  text, row_number() over () - 1 as seq from reviews)
select user_id, product_id, rating, text, min(seq) as first_seq
from r where user_id is not null and product_id is not null and rating is not null and text is not null
group by all
"""

CLEAN_PRODUCTS = """
with d as (select distinct parent_asin as product_id, main_category, average_rating, rating_number, price, categories
           from products
           where parent_asin is not null and main_category is not null and average_rating is not null
             and rating_number is not null and price is not null and categories is not null)
select product_id, lower(regexp_replace(main_category, '^\\s+|\\s+$', '', 'g')) as main_category,
       average_rating, rating_number, price,
       list_transform(categories, lambda c: lower(regexp_replace(c, '^\\s+|\\s+$', '', 'g'))) as categories
from d
"""

ACTIVITY_FILTER = f"""
with c as ({CLEAN_REVIEWS}),
     f as (select *, count(*) over (partition by user_id) as n_user,
                     count(*) over (partition by product_id) as n_product from c)
select user_id, product_id, rating, text, n_user, n_product from f
where n_user >= {{min_user}} and n_product >= {{min_product}}
"""

ENRICH_REVIEWS = f"""
with a as ({ACTIVITY_FILTER}), p as ({CLEAN_PRODUCTS})
select distinct a.user_id, a.product_id, a.rating, a.text, p.main_category, p.average_rating, p.rating_number,
       p.price, p.categories
from a join p using (product_id)
"""

EDGES = f"select distinct user_id, product_id from ({ENRICH_REVIEWS})"

PROJECT_USERS = f"""
with e as ({EDGES})
select distinct a.user_id as src, b.user_id as dst from e a join e b on a.product_id = b.product_id
where a.user_id < b.user_id
"""

PROJECT_PRODUCTS = f"""
with e as ({EDGES})
select distinct a.product_id as src, b.product_id as dst from e a join e b on a.user_id = b.user_id
where a.product_id < b.product_id
"""

NODE_DEGREES = f"""
with e as ({EDGES})
select 'user' as type, user_id as id, count(*) as degree from e group by user_id
union all
select 'product' as type, product_id as id, count(*) as degree from e group by product_id
"""

DEGREE_CENTRALITY = f"""
with d as ({NODE_DEGREES}), n as (select count(*) as n from d)
select type, id, case when n > 1 then degree / (n - 1) else 0 end as deg from d, n
"""

USER_HISTORY = f"""
with e as ({EDGES})
select user_id, list_sort(list(distinct product_id)) as products, count(distinct product_id) as n_products
from e group by user_id
"""

GRAPH_SUMMARY = f"""
with e as ({EDGES})
select 'bipartite' as graph, (select count(distinct user_id) + count(distinct product_id) from e) as nodes,
       (select count(*) from e) as edges
union all select 'users', (select count(distinct user_id) from e), (select count(*) from ({PROJECT_USERS}))
union all select 'products', (select count(distinct product_id) from e), (select count(*) from ({PROJECT_PRODUCTS}))
"""

ELIGIBLE_EDGES = f"""
with e as ({EDGES}),
     du as (select user_id, count(*) as d from e group by all),
     dp as (select product_id, count(*) as d from e group by all)
select e.user_id, e.product_id from e join du using (user_id) join dp using (product_id)
where du.d >= {{min_degree}} and dp.d >= {{min_degree}}
"""

HOLDOUT_EDGES = f"""
with el as ({ELIGIBLE_EDGES}),
     n as (select least(cast(floor((select count(*) from ({EDGES})) * {{fraction}}) as bigint),
                        (select count(*) from el)) as n),
     ranked as (select user_id, product_id,
                       row_number() over (order by md5('{{seed}}|split|' || user_id || '|' || product_id),
                                                   user_id, product_id) as rn
                from el)
select user_id, product_id from ranked where rn <= (select n from n)
"""

TRAINING_GRAPH = f"""
select e.user_id, e.product_id from ({EDGES}) e
left join ({HOLDOUT_EDGES}) h on h.user_id = e.user_id and h.product_id = e.product_id
where h.user_id is null
"""

PRODUCT_SIMILARITY = f"""
with pr as ({PROJECT_PRODUCTS}),
     nodes as (select distinct product_id as id from ({EDGES})),
     sym as (select src as a, dst as b from pr union all select dst, src from pr),
     deg as (select n.id, count(s.b) as d from nodes n left join sym s on s.a = n.id group by n.id),
     paths as (select l.b as u, r.b as v, d.d as dw from sym l join sym r on l.a = r.a join deg d on d.id = l.a
               where l.b < r.b),
     sp as (select u, v, count(*) as common, sum(1 / ln(dw)) as aa from paths group by all),
     pairs as (select a.id as u, b.id as v from nodes a join nodes b on a.id < b.id)
select p.u as product_u, p.v as product_v, coalesce(sp.common, 0) as common, coalesce(sp.aa, 0.0) as AA_score,
       coalesce(sp.common / (du.d + dv.d - sp.common), 0.0) as jaccard
from pairs p left join sp on sp.u = p.u and sp.v = p.v
join deg du on du.id = p.u join deg dv on dv.id = p.v
where not exists (select 1 from pr where pr.src = p.u and pr.dst = p.v)
"""

ITEM_SCORES_SUM = f"""
with tr as ({TRAINING_GRAPH}), ps as ({PRODUCT_SIMILARITY}),
     sym as (select product_u as src, product_v as dst, AA_score as s from ps
             union all select product_v, product_u, AA_score from ps),
     prods as (select distinct product_id from ({EDGES}))
select tr.user_id, sym.dst as product_id, sum(sym.s) as score
from tr join sym on sym.src = tr.product_id
where sym.dst in (select product_id from prods)
  and (tr.user_id, sym.dst) not in (select (user_id, product_id) from tr)
group by all
"""

TOP_K = f"""
select user_id, product_id, score, rank from (
  select *, row_number() over (partition by user_id order by round(score, 9) desc, product_id) as rank
  from ({ITEM_SCORES_SUM})) where rank <= {{k}}
"""

ORACLE_PARAMS = {"min_user": 60, "min_product": 1200, "min_degree": 2, "fraction": 0.1, "seed": 42, "k": 10}


def render(sql: str, **params) -> str:
    """Fill the parameters of a statement (defaults for those not given)."""
    return sql.format(**{**ORACLE_PARAMS, **params})


ORACLE_SQL = {
    "clean_reviews": render(CLEAN_REVIEWS),
    "clean_products": render(CLEAN_PRODUCTS),
    "activity_filter": render(ACTIVITY_FILTER),
    "enrich_reviews": render(ENRICH_REVIEWS),
    "project_users": render(PROJECT_USERS),
    "project_products": render(PROJECT_PRODUCTS),
    "node_degrees": render(NODE_DEGREES),
    "degree_centrality": render(DEGREE_CENTRALITY),
    "user_history": render(USER_HISTORY),
    "graph_summary": render(GRAPH_SUMMARY),
    "eligible_edges": render(ELIGIBLE_EDGES),
    "holdout_edges": render(HOLDOUT_EDGES),
    "training_graph": render(TRAINING_GRAPH),
    "candidate_pairs": render(f"select product_u, product_v, common from ({PRODUCT_SIMILARITY})"),
    "adamic_adar": render(f"select product_u, product_v, AA_score from ({PRODUCT_SIMILARITY})"),
    "jaccard_similarity": render(f"select product_u, product_v, jaccard from ({PRODUCT_SIMILARITY})"),
    "product_similarity": render(f"select product_u, product_v, AA_score, jaccard from ({PRODUCT_SIMILARITY})"),
    "item_scores_sum": render(ITEM_SCORES_SUM),
    "top_k_recommendations": render(TOP_K),
}
